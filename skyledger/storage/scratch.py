"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

_CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"
_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, ready for checkpoints.

    Only a local session may leave it unset and get a temporary folder; on a cluster that
    folder would not be shared.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = (
            spark.conf.get(_CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {_CHECKPOINT_DIR_CONF_KEY} to a folder that all executors can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="skyledger-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/skyledger/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly compute a summary and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@dataclass(frozen=True)
class SizedCheckpoint:
    """A checkpointed DataFrame with its row count and estimated size in bytes."""

    rows: DataFrame
    count: int
    size: int


def checkpoint_with_size(df: DataFrame) -> SizedCheckpoint:
    """Checkpoint ``df``, counting its rows and estimating its size in the same pass."""
    size_terms = [f"count(*) * {8 * len(df.columns) + 16}"]
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_terms.append(f"coalesce(sum(octet_length(`{field.name}`)), 0)")
        elif not isinstance(field.dataType, AtomicType):
            size_terms.append(
                f"coalesce(sum(octet_length(to_json(`{field.name}`))), 0)"
            )
    observation = Observation()
    size = F.expr(f"{' + '.join(size_terms)} AS size")
    checkpointed_df = checkpoint(
        df.observe(observation, F.expr("count(*) AS count"), size)
    )
    return SizedCheckpoint(checkpointed_df, **observation.get)


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a scan of it.

    Prefer this to ``checkpoint`` for large results, which benefit from compression and downstream
    pruning, and for iterative self-joins, where the planner needs accurate size statistics.
    """
    path = new_scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
