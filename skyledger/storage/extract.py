"""File extracts published at a stable path for external consumers."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.schemas import require_schema
from skyledger.storage.files import Folder, escape_glob
from skyledger.storage.table import FileFormat, empty_table


class Extract:
    """An extract directory, ``<parent>/<name>``, that contains only the current part files.

    New data is staged in ``_drafts``. The old directory is then moved to ``_superseded`` and the
    staged one is renamed into place, so readers never see mixed or partial data. The directory is
    missing between the two renames; if the job stops there, the next write restores it.
    """

    def __init__(
        self,
        spark: SparkSession,
        parent: str,
        name: str,
        schema: StructType,
        kind: FileFormat,
    ):
        self.spark = spark
        self.name = name
        self.schema = schema
        self.file_format = kind
        self._parent = Folder(spark, parent)
        self.path = f"{self._parent.path}/{name}"

    def exists(self) -> bool:
        """Return whether the extract has been published."""
        return self._parent.has(self.name)

    def read(self) -> DataFrame:
        """Read the current extract, or return an empty DataFrame if it hasn't been published."""
        if not self.exists():
            return empty_table(self.spark, self.schema)
        return self.file_format.reader(self.spark, self.schema).load(
            escape_glob(self.path)
        )

    def replace(self, rows: DataFrame) -> None:
        """Replace the extract with ``rows``, raising ``SchemaMismatch`` if the schema differs."""
        require_schema(rows, self.schema, self.path)
        version_name = f"{self.name}-{uuid.uuid4().hex}"
        self.file_format.writer(rows).save(
            f"{self._parent.path}/_drafts/{version_name}"
        )
        if self.exists():
            self._parent.move(self.name, f"_superseded/{version_name}")
        self._parent.move(f"_drafts/{version_name}", self.name)
