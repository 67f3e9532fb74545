"""The landing zone, with one Parquet file or directory per input table."""

from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import INPUTS, LANDED_FILES, OPTIONAL_INPUTS
from skyledger.sources.catalog import read_text_csv
from skyledger.storage.files import Folder, escape_glob
from skyledger.storage.table import empty_table

_OPTIONAL_TABLES = (*OPTIONAL_INPUTS, "arrival_responses")
_TEXT_TABLES = ("airport_catalog", "sample_states")


class Landing(Mapping[str, DataFrame]):
    """Mapping of input table names to DataFrames, each read with its declared schema.

    Tables are read from ``<folder>/<name>.parquet`` unless overridden in ``paths``. The catalogue
    and the sample fall back to ``<name>.csv``. A missing optional table is read as an empty
    DataFrame. Any other problem, such as a corrupt file, raises an error.
    """

    def __init__(
        self, spark: SparkSession, folder: str, paths: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self._paths = {
            name: f"{str(folder).rstrip('/')}/{name}.parquet" for name in INPUTS
        }
        self._paths.update(paths or {})

    def __getitem__(self, name: str) -> DataFrame:
        schema = INPUTS[name]
        path = escape_glob(self._paths[name])
        if name in _OPTIONAL_TABLES and not self.has(name):
            return empty_table(self.spark, schema)
        if name in _TEXT_TABLES and not self.has(name):
            return read_text_csv(
                self.spark, f"{path.removesuffix('.parquet')}.csv", schema
            )
        return self.spark.read.schema(schema).parquet(path)

    def __iter__(self) -> Iterator[str]:
        return iter(INPUTS)

    def __len__(self) -> int:
        return len(INPUTS)

    def has(self, name: str) -> bool:
        """Return whether the table's Parquet path exists."""
        return Folder(self.spark, self._paths[name]).exists()

    def files(self, name: str) -> DataFrame:
        """List a table's current files (``file``, ``size``, ``modified``) without opening them."""
        if name in _OPTIONAL_TABLES and not self.has(name):
            return empty_table(self.spark, LANDED_FILES)
        listing = self.spark.read.format("binaryFile").load(
            escape_glob(self._paths[name])
        )
        metadata_columns = (
            f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
        )
        return listing.select(*metadata_columns).toDF(*LANDED_FILES.names)

    def read_files(self, name: str, files: Sequence[str]) -> DataFrame:
        """Read only the given ``files`` of a table."""
        if not files:
            return empty_table(self.spark, INPUTS[name])
        paths = [escape_glob(unquote(file)) for file in files]
        reader = self.spark.read.schema(INPUTS[name])
        table_path = self._paths[name]
        if Folder(self.spark, table_path).last("*=*"):
            reader = reader.option("basePath", table_path)
        return reader.parquet(*paths)

    def stream(self, name: str, files_per_batch: int = 10_000) -> DataFrame:
        """Read the table as a stream of existing and newly arriving files, oldest first."""
        parent, separator, basename = escape_glob(self._paths[name]).rpartition("/")
        reader = self.spark.readStream.schema(INPUTS[name])
        # The file stream source accepts a single file only if its path is a glob pattern.
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
            f"{parent}{separator}{{{basename}}}"
        )
