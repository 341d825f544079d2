"""High-water marks that track the latest source timestamp loaded into a table."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from tillhouse.sources.table import Progress, VersionedTable


@dataclass(frozen=True)
class HighWaterMark:
    """The number of completed ``runs`` and the latest timestamp loaded, in microseconds since the Unix epoch."""

    runs: int = 0
    newest: int | None = None

    @classmethod
    def of(cls, table: VersionedTable) -> HighWaterMark:
        """Read the high-water mark committed with the table's data."""
        return cls(**table.progress.get("mark", {}))

    @property
    def progress(self) -> Progress:
        """The high-water mark serialized as commit metadata."""
        return {"mark": asdict(self)}

    def rows_above(self, source: DataFrame, ts_col: str) -> DataFrame:
        """Return the rows above the high-water mark. Rows with a null timestamp are loaded only by the first run.

        The filter compares against a literal, so it can be pushed down to a database or Parquet scan.
        """
        if self.runs == 0:
            return source
        if self.newest is None:
            return source.filter(col(ts_col).isNotNull())
        return source.filter(col(ts_col) > timestamp_micros(lit(self.newest)))

    def after(self, batch: DataFrame, ts_col: str) -> HighWaterMark:
        """Return the high-water mark after a run loads ``batch``. Late-arriving rows never move it backwards."""
        max_ts = batch.agg(unix_micros(F.max(ts_col))).first()[0]
        return HighWaterMark(
            self.runs + 1,
            max((ts for ts in (self.newest, max_ts) if ts is not None), default=None),
        )
