"""The folder layout of a warehouse."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.storage.extract import Extract
from skyledger.storage.history import Dataset, History
from skyledger.storage.scratch import new_scratch_path
from skyledger.storage.table import CSV, TEXT, Table


@dataclass(frozen=True)
class Lake:
    """All tables and extracts that the jobs write, under one root folder."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the session's checkpoint directory."""
        return cls(spark, new_scratch_path(spark, "lake"))

    def raw(self, name: str) -> Table:
        """Return the raw table holding the latest load of an input."""
        return Table(self.spark, f"{self.root}/raw/{name}", schemas.INPUTS[name])

    def raw_tables(self) -> dict[str, DataFrame]:
        """Read the warehouse's five source tables. Optional ones are empty if never loaded."""
        required = ("airport_catalog", "live_states")
        for name in required:
            if not self.raw(name).exists():
                raise FileNotFoundError(f"{name} has not been loaded into {self.root}")
        return {
            name: self.raw(name).read()
            for name in (*required, *schemas.OPTIONAL_INPUTS)
        }

    def history(self, dataset: Dataset) -> History:
        """Return a dataset's history, partitioned by collection month."""
        return History(self.spark, f"{self.root}/history/{dataset.name}", dataset)

    def mart(self, name: str) -> Table:
        """Return one of the seven mart tables."""
        return Table(self.spark, f"{self.root}/marts/{name}", schemas.MARTS[name])

    def date_spine(self) -> Table:
        """Return the date spine table, with one row per day."""
        return Table(self.spark, f"{self.root}/marts/date_spine", schemas.DATE_SPINE)

    def check_results(self) -> Table:
        """Return the table of failure counts from the latest data quality checks."""
        return Table(
            self.spark, f"{self.root}/quality/check_results", schemas.CHECK_RESULTS
        )

    def extract(self, name: str) -> Extract:
        """Return a CSV extract for the dashboards, at the fixed path ``extracts/<name>.csv``."""
        schema = schemas.EXTRACTS[name]
        return Extract(self.spark, f"{self.root}/extracts", f"{name}.csv", schema, CSV)

    def briefing(self) -> Extract:
        """The text that grounds the data chat's answers, always at ``extracts/briefing.txt``."""
        schema = schemas.build_schema(value="string")
        return Extract(
            self.spark, f"{self.root}/extracts", "briefing.txt", schema, TEXT
        )

    def table(
        self, name: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> Table:
        """Return an arbitrary table at the path ``name``, relative to the root."""
        return Table(self.spark, f"{self.root}/{name}", schema, partition_by)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and return a scan of the written data."""
        return self.table(name, df.schema).replace(df)
