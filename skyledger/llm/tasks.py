"""Helpers for running this package's Arrow code inside Spark tasks."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.llm.batches import SLICE_BYTES, rebatch
from skyledger.llm.frames import quoted, text_or_empty
from skyledger.storage.files import Folder
from skyledger.storage.scratch import new_scratch_path

Batches = Iterable[pa.RecordBatch]

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def _prepare_session(spark: SparkSession) -> None:
    """Limit the Arrow batch size, unless already configured, and ship the library to executors.

    Both the JVM and the Python worker retain off-heap memory for the largest batch they have
    processed, and the default batch holds 10,000 full texts.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(SLICE_BYTES))
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors, once per application.

    Skipped if the library was imported from an archive, as ``--py-files`` already distributed it.
    """
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(_PACKAGE_DIR.parent)), source.read_bytes()
                )
        folder = Folder(spark, new_scratch_path(spark, "code"))
        archive_name = f"{folder.path.rpartition('/')[2]}.zip"
        folder.create(archive_name, buffer.getvalue())
        sc.addPyFile(f"{folder.uri}/{archive_name}")
        _shipped_app_ids.add(sc.applicationId)


def require_empty_folder(spark: SparkSession, path: str) -> Folder:
    """Return an output folder, raising if it is not empty so that tasks cannot overwrite data."""
    folder = Folder(spark, path)
    if folder.last("*") is not None:
        raise FileExistsError(f"{path} is not empty")
    return folder


def valid_text(name: str = "text") -> Column:
    """Make a text column decodable in Python: nulls become empty, invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(text_or_empty(name)).alias(name)


def map_batches(df: DataFrame, func: Callable[[Batches], Batches], schema) -> DataFrame:
    """Prepare the session and apply ``func`` with ``mapInArrow``."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Prepare the session and apply ``func`` with ``applyInArrow``. Callers must limit group size."""
    _prepare_session(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def annotate(
    df: DataFrame,
    input_col: Column,
    compute_columns: Callable[[pa.Array], Sequence],
    schema: str,
    keep: Sequence[str],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return the ``keep`` columns followed by the computed columns defined in ``schema``.

    ``compute_columns`` receives about ``slice_bytes`` of unsplit ``input_col`` values per call and
    returns one array per ``schema`` column. These replace any ``keep`` columns with the same name.
    """
    added_schema = StructType.fromDDL(schema)
    passthrough_schema = df.select(*map(quoted, keep)).drop(*added_schema.names).schema
    output_names = passthrough_schema.names + added_schema.names

    def annotate_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, 0, slice_bytes):
            values, *passthrough_cols = batch.columns
            yield pa.record_batch(
                [*passthrough_cols, *compute_columns(values)], names=output_names
            )

    input_df = df.select(input_col, *map(quoted, passthrough_schema.names))
    renamed_df = input_df.toDF(*(f"c{i}" for i in range(len(input_df.columns))))
    return map_batches(
        renamed_df,
        annotate_batches,
        StructType(passthrough_schema.fields + added_schema.fields),
    )
