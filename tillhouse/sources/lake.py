"""Directory layout of the data lake."""

from __future__ import annotations

from dataclasses import dataclass

from tillhouse.datasets import Dataset

LANDING_FOLDER = "landing"
SILVER_FOLDER = "standardized"


@dataclass(frozen=True)
class Lake:
    """The paths of the four zones: raw files, cleaned datasets, invalid rows and the star schema."""

    landing_zone: str
    silver_zone: str
    rejected_zone: str
    gold_zone: str

    @classmethod
    def at(cls, root: str) -> Lake:
        """Return the default layout, with all zones under ``root``."""
        root = root.rstrip("/")
        return cls(
            f"{root}/{LANDING_FOLDER}",
            f"{root}/{SILVER_FOLDER}",
            f"{root}/rejected",
            f"{root}/gold",
        )

    def landing(self, dataset: Dataset) -> str:
        """Return the path for a dataset's raw files."""
        return f"{self.landing_zone}/{dataset.file_format}/{dataset.name}"

    def silver(self, dataset: Dataset) -> str:
        """Return the path for a dataset's cleaned, valid rows."""
        return f"{self.silver_zone}/{dataset.name}"

    def rejected(self, dataset: Dataset) -> str:
        """Return the path for a dataset's invalid rows."""
        return f"{self.rejected_zone}/{dataset.name}"

    def quarantine(self, dataset: Dataset) -> str:
        """Return the path where a dataset's deliveries are stored in full if they fail validation."""
        return f"{self.rejected_zone}/quarantine/{dataset.name}"

    def delivery_checks(self, dataset: Dataset) -> str:
        """Return the path for each delivery's counts and validation result."""
        return f"{self.rejected_zone}/delivery_checks/{dataset.name}"

    def gold(self, table_name: str) -> str:
        """Return the path for a dimension or fact table."""
        return f"{self.gold_zone}/{table_name}"
