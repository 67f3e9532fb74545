"""Aggregate n-gram counts by shuffling compressed blocks.

Most n-grams in a corpus occur once, so map-side combining saves little, and one shuffle row per
n-gram would be several times the size of the text. Instead, each task emits one block per shard:
its n-grams' word ids, sorted, delta-encoded and compressed one byte plane at a time. Sharding uses
the hash of the whole n-gram, so frequent words or contexts cannot cause skew.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import hash_rows, narrowed, find_run_starts
from skyledger.llm.hash_arrays import group_by_shard
from skyledger.llm.tasks import map_groups
from skyledger.operators.joins import union_all

BLOCK_SCHEMA = "shard long, widths binary, planes binary"
_BLOCK_ARROW_SCHEMA = pa.schema(
    {"shard": pa.int64(), "widths": pa.binary(), "planes": pa.binary()}
)

Columns = Sequence[np.ndarray]


@dataclass(frozen=True)
class Tally:
    """Distinct rows of ``keys`` with their summed ``counts``, sorted by ``hashes``."""

    hashes: np.ndarray
    keys: Columns
    counts: Columns

    @classmethod
    def of(cls, keys: Columns, counts: Columns) -> "Tally":
        hashes = hash_rows(keys)
        order = np.argsort(hashes)
        hashes = hashes[order]
        starts = find_run_starts(hashes)
        sums = (
            np.add.reduceat(count[order], starts, dtype=np.uint64) for count in counts
        )
        first_indices = order[starts]
        return cls(
            hashes[starts],
            [narrowed(key[first_indices]) for key in keys],
            [*map(narrowed, sums)],
        )

    def blocks(self, num_shards: int) -> pa.Table:
        """Serialise the keys and counts as one ``BLOCK_SCHEMA`` row per non-empty shard."""
        order = np.argsort(self.keys[0])
        compressor = zstandard.ZstdCompressor(level=1)
        rows = []
        for shard, positions in group_by_shard(self.hashes[order], num_shards):
            row_indices = order[positions]
            columns = [column[row_indices] for column in (*self.keys, *self.counts)]
            columns[0][1:] = np.diff(columns[0])
            stream = compressor.compressobj(sum(c.nbytes for c in columns))
            chunks = []
            for column in columns:
                for plane in column.view(np.uint8).reshape(-1, column.itemsize).T:
                    chunks.append(stream.compress(np.ascontiguousarray(plane)))
                    chunks.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
            widths = bytes(c.itemsize for c in columns)
            planes = b"".join(chunks) + stream.flush()
            rows.append({"shard": shard, "widths": widths, "planes": planes})
        return pa.Table.from_pylist(rows, _BLOCK_ARROW_SCHEMA)


def sum_by_shard(
    blocks_df: DataFrame,
    num_shards: int,
    column_counts: tuple[int, int],
    finalize: Callable[[int, Tally], pa.Table],
    schema: str,
) -> DataFrame:
    """Merge the blocks into one ``Tally`` per shard and apply ``finalize``, even to empty shards.

    Each shard runs in its own task. ``column_counts`` is the number of key and of count columns.
    """

    def merge_shard(group: pa.Table) -> pa.Table:
        return finalize(
            group["shard"][0].as_py(), _merge_blocks(group.drop_null(), *column_counts)
        )

    all_shards_df = blocks_df.sparkSession.range(num_shards, numPartitions=1).toDF(
        "shard"
    )
    combined_df = union_all([blocks_df, all_shards_df]).withColumn(
        "shard", F.col("shard").cast("int")
    )
    return map_groups(
        combined_df.repartitionById(num_shards, "shard"), ["shard"], merge_shard, schema
    )


def _merge_blocks(blocks: pa.Table, num_key_cols: int, num_count_cols: int) -> Tally:
    columns = [[np.empty(0, np.uint8)] for _ in range(num_key_cols + num_count_cols)]
    for block in blocks.to_pylist():
        data = np.frombuffer(zstandard.decompress(block["planes"]), np.uint8)
        planes = data.reshape(sum(block["widths"]), -1)
        for chunks, width in zip(columns, block["widths"], strict=True):
            chunks.append(planes[:width].T.copy().view(f"u{width}").ravel())
            planes = planes[width:]
        np.cumsum(columns[0][-1], out=columns[0][-1])
    columns = [np.concatenate(chunks) for chunks in columns]
    return Tally.of(columns[:num_key_cols], columns[num_key_cols:])
