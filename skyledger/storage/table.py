"""File-based tables with atomic commits.

``mode("overwrite")`` deletes the old files first, so a job that fails midway loses the table.
Here every write goes to a new folder, and a small commit file then lists the active folders::

    <table>/load=3f9c.../collected_month=2026-03/part-*.parquet
    <table>/_published/0000000007.json

A load that no commit references is never read, so incomplete loads are ignored.
No data file is renamed or deleted, so this is also safe on object stores and with concurrent
readers. A table should have one writer at a time; a merge fails if another writer commits first.
"""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from skyledger.schemas import conform_to_schema, require_schema
from skyledger.storage.files import Folder, escape_glob


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format with its write and read options."""

    name: str
    write_options: Mapping[str, str]
    read_options: Mapping[str, str]

    def reader(self, spark: SparkSession, schema: StructType) -> DataFrameReader:
        return spark.read.format(self.name).schema(schema).options(**self.read_options)

    def writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.format(self.name).options(**self.write_options)


PARQUET = FileFormat("parquet", {"compression": "zstd"}, {})
TEXT = FileFormat("text", {}, {})

_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ssXXXXX",
}

# Null is written as an empty field and '' as "". The reader parses both as null unless
# nullValue is set to a sentinel that never occurs in the data.
CSV = FileFormat(
    "csv",
    _CSV_DIALECT,
    {**_CSV_DIALECT, "multiLine": "true", "nullValue": uuid.uuid4().hex},
)


class ConcurrentWrite(RuntimeError):
    """Another writer published first, so publishing now would lose its rows."""


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that lets the optimizer prune every plan branch that reads it."""
    return conform_to_schema(spark.range(0).select().limit(0), schema)


class Table:
    """A folder of Parquet or CSV files with a declared schema."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        file_format: FileFormat = PARQUET,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self.file_format = file_format
        self._records = Folder(spark, f"{self.path}/_published")

    def version(self) -> int:
        """Return the number of published loads. Versions have no gaps, so exponential search works."""
        latest, step = 0, 1
        while self._records.has(_commit_file_name(latest + step)):
            latest, step = latest + step, 2 * step
        while step := step // 2:
            latest += step * self._records.has(_commit_file_name(latest + step))
        return latest

    def exists(self) -> bool:
        """Return whether any load has been published."""
        return self.version() > 0

    def folders(self) -> dict[str, str]:
        """Map each partition to its current path. An unpartitioned table has the single key ``''``."""
        return self._locate(self._current()[1])

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current version, optionally limited to ``partitions``; empty before the first load."""
        paths = self.folders()
        selected = paths if partitions is None else paths.keys() & set(partitions)
        return self._scan(sorted(paths[partition] for partition in selected))

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return a scan of the written data."""
        load = self.write(rows)
        self.publish(load)
        return self.preview(load)

    def replace_partitions(self, rows: DataFrame, partitions: Iterable[str]) -> None:
        """Overwrite ``partitions`` with ``rows``, dropping any of them that receive no rows."""
        version = self.version()
        self.publish(self.write(rows), onto=version, instead_of=partitions)

    def write(self, rows: DataFrame) -> dict[str, str]:
        """Validate the schema of ``rows`` and stage them as a load that readers can't see yet."""
        require_schema(rows, self.schema, self.path)
        load_name = f"load={uuid.uuid4().hex}"
        writer = self.file_format.writer(rows)
        writer.save(
            f"{self.path}/{load_name}", partitionBy=list(self.partition_by) or None
        )
        return dict.fromkeys(self._partitions_in(load_name), load_name)

    def preview(self, load: Mapping[str, str]) -> DataFrame:
        """Read a staged load so that it can be validated before publishing."""
        return self._scan(list(self._locate(load).values()))

    def publish(
        self,
        load: Mapping[str, str],
        onto: int | None = None,
        instead_of: Iterable[str] = (),
    ) -> None:
        """Commit a staged load as the whole table, or apply its partitions on top of version ``onto``.

        Existing partitions listed in ``instead_of`` are dropped even if the load has no replacement.

        Raises:
            ConcurrentWrite: if ``onto`` is no longer the current version.
        """
        version, manifest = self._current()
        if onto not in (None, version):
            raise ConcurrentWrite(
                f"{self.path} changed while it was being merged; merge again"
            )
        retained = () if onto is None else sorted(manifest.keys() - set(instead_of))
        new_manifest = {
            partition: manifest[partition] for partition in retained
        } | dict(load)
        self._records.create(
            _commit_file_name(version + 1), json.dumps(new_manifest, indent=1).encode()
        )

    def unused_folders(self) -> list[str]:
        """List superseded partitions and incomplete loads for a retention job to expire.

        Loads that are still being written are listed too, so expire only old folders.
        """
        manifest = self._current()[1]
        unused = []
        for load_name in Folder(self.spark, self.path).find("load=*"):
            if load_name in manifest.values():
                partitions = self._partitions_in(load_name)
                unused += [
                    f"{load_name}/{part}"
                    for part in partitions
                    if manifest.get(part) != load_name
                ]
            else:
                unused.append(load_name)
        return [f"{self.path}/{folder}" for folder in unused]

    def _partitions_in(self, load_name: str) -> list[str]:
        pattern = "/".join(f"{column}=*" for column in self.partition_by)
        return (
            Folder(self.spark, f"{self.path}/{load_name}").find(pattern)
            if pattern
            else [""]
        )

    def _current(self) -> tuple[int, dict[str, str]]:
        version = self.version()
        return version, (
            json.loads(self._records.read_text(_commit_file_name(version)))
            if version
            else {}
        )

    def _locate(self, manifest: Mapping[str, str]) -> dict[str, str]:
        return {
            part: f"{self.path}/{load_name}/{part}".rstrip("/")
            for part, load_name in manifest.items()
        }

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_table(self.spark, self.schema)
        reader = self.file_format.reader(self.spark, self.schema)
        patterns = [escape_glob(path) for path in paths]
        if not self.partition_by:
            return reader.load(patterns)
        return reader.load(patterns, basePath=self.path).select(self.schema.names)
