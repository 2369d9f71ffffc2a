"""Table paths under a job's output folder."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from assaylake.sources.scratch import new_scratch_folder


@dataclass(frozen=True)
class Lake:
    """The output folder of one job. Jobs that store Silver differently need separate lakes."""

    root: str

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the session's shared checkpoint directory."""
        return cls(new_scratch_folder(spark, "lake").path)

    def table(self, name: str) -> str:
        """Return the path of a table or file in the lake."""
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def silver(self) -> str:
        """Path of the Silver table of cleaned transactions."""
        return self.table("silver")

    @property
    def quarantine(self) -> str:
        """Path of the table of raw rows that failed validation, with their rejection reasons."""
        return self.table("quarantine")

    @property
    def risk_by_region(self) -> str:
        """Path of the Gold table of mean risk score per region."""
        return self.table("gold/risk_by_region")

    @property
    def top_sales(self) -> str:
        """Path of the Gold table of largest sales, considering only the latest sale per address."""
        return self.table("gold/top_sales")

    @property
    def quality(self) -> str:
        """Path of the data quality reports for all runs."""
        return self.table("quality")
