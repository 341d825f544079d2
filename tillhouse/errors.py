"""Exceptions raised by the jobs."""


class RowCountMismatch(RuntimeError):
    """The number of rows written differs from the number of rows read."""

    def __init__(self, dataset: str, expected: int, found: int) -> None:
        super().__init__(
            f"{dataset}: read {expected} rows, but the written files hold {found}"
        )


class UnfinishedLoad(RuntimeError):
    """A dataset was read while a job was overwriting it, or after that job was interrupted or failed."""

    def __init__(self, path: str) -> None:
        super().__init__(
            f"{path} is missing or only partly written; wait for its load, or run that load again"
        )


class IncompleteErasure(RuntimeError):
    """A dataset still contains rows for customers that should have been erased."""

    def __init__(self, path: str, rows: int) -> None:
        super().__init__(
            f"{path} still holds {rows} rows of erased customers; erase into a lake of a new name"
        )
