"""Joins between a large and a smaller table, with the strategy chosen by measured size."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.storage.scratch import (
    SizedCheckpoint,
    checkpoint,
    checkpoint_with_size,
    materialize_to_parquet,
)

BROADCAST_LIMIT_CONF_KEY = "spark.skyledger.maxBroadcastBytes"
_DEFAULT_BROADCAST_LIMIT = 64 << 20

_TILE_ROWS = 256
_PAIRS_PER_TASK = 250_000

# Size of the bitmap returned by ``bitmap_construct_agg``.
_PAGE_BYTES = 4096
_PAGE_BITS = 8 * _PAGE_BYTES
_BITS_PER_KEY = 32


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(
            BROADCAST_LIMIT_CONF_KEY, str(_DEFAULT_BROADCAST_LIMIT)
        )
    )


def is_small(table: SizedCheckpoint) -> bool:
    """Return whether a table is within the broadcast limit and so fits in a single task."""
    return table.size <= _get_broadcast_limit(table.rows)


def _key_hash(facts: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join key consistently on both sides, even if their integer widths differ."""
    return F.xxhash64(
        *(F.col(name).try_cast(facts.schema[name].dataType) for name in on)
    )


def _hash_bucket(
    df: DataFrame, num_buckets: Column | int, *extra_cols: Column
) -> Column:
    """Hash each row into ``[0, num_buckets)`` by content, so task retries are deterministic."""
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return F.pmod(F.hash(*hashable_cols, *extra_cols), F.lit(num_buckets))


def _salt_hot_keys(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` column to both sides to spread hot keys across all shuffle partitions.

    The hot key list is capped at the partition count, since at most that many keys can each fill
    a partition. Only lookup rows for hot keys are replicated. The salt hash includes the
    partition ID so that identical rows are spread too.
    """
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = facts.groupBy(F.xxhash64(*on).alias("_busy")).count()
    top_keys = key_counts.orderBy(F.desc("count"), "_busy").limit(num_partitions)
    row_fraction = F.col("count") / F.sum("count").over(Window.partitionBy())
    hot_keys = checkpoint(
        top_keys.select(
            "_busy", F.ceil(row_fraction * num_partitions).cast("int").alias("_salts")
        )
    )
    key_hash = _key_hash(facts, on)
    num_salts = F.coalesce("_salts", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(F.broadcast(hot_keys), key_hash == F.col("_busy"), "left")
        return joined.withColumn("_salt", salt).drop("_busy", "_salts")

    fact_salt = _hash_bucket(facts, num_salts, F.spark_partition_id())
    return with_salt(facts, fact_salt), with_salt(
        lookup, explode_range(0, num_salts - 1)
    ).hint("merge")


def _join(
    facts: DataFrame,
    lookup: SizedCheckpoint,
    on: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    if is_small(lookup):
        lookup_df = F.broadcast(lookup.rows)
    else:
        facts, lookup_df = _salt_hot_keys(facts, lookup.rows, on)
        on = [*on, "_salt"]
    key_aliases = {name: f"_lookup_{name}" for name in on}
    join_condition = F.expr(
        " AND ".join(f"{name} = {alias}" for name, alias in key_aliases.items())
    )
    if condition is not None:
        join_condition &= condition
    joined = facts.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how)
    return joined.drop("_salt", *key_aliases.values())


def explode_range(first: Column | int, last: Column | int) -> Column:
    """Generate one row per integer from ``first`` to ``last``, inclusive."""
    return F.explode(F.sequence(F.lit(first), F.lit(last)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Equi-join ``facts``, which may be large and skewed, to a smaller ``lookup``.

    The lookup is eagerly checkpointed and measured. Up to ``spark.skyledger.maxBroadcastBytes``
    it is broadcast to avoid shuffling the facts. Above that limit, the fact keys are counted
    first, and both sides are shuffled with each hot key salted in proportion to its row count.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``condition`` is an additional
    join predicate.
    """
    return _join(facts, checkpoint_with_size(lookup), on, how, condition)


def join_sparse(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``join_lookup``, optimized for a wide, stored fact table with few matches.

    If the lookup is too large to broadcast, a bitmap of its key hashes is broadcast instead,
    within the same limit. Fact rows whose bit is unset can't match and skip the shuffle; ``left``
    and ``left_anti`` joins recover them with a second scan. With more keys than bits the bitmap
    would filter out little, so all facts are shuffled. Every strategy returns the same rows.
    """
    sized_lookup = checkpoint_with_size(lookup)
    target_pages = math.ceil(sized_lookup.count * _BITS_PER_KEY / _PAGE_BITS)
    num_pages = min(target_pages, _get_broadcast_limit(facts) // _PAGE_BYTES)
    if is_small(sized_lookup) or num_pages * _PAGE_BITS <= sized_lookup.count:
        return _join(facts, sized_lookup, on, how, None)
    flagged = _probe_key_bitmap(
        facts, sized_lookup.rows, _key_hash(facts, on), num_pages
    )
    joined = _join(
        flagged.filter("_may_match").drop("_may_match"), sized_lookup, on, how, None
    )
    if how in ("inner", "left_semi"):
        return joined
    return union_all([joined, flagged.filter("NOT _may_match").drop("_may_match")])


def _probe_key_bitmap(
    facts: DataFrame, lookup: DataFrame, key_hash: Column, num_pages: int
) -> DataFrame:
    """Add ``_may_match``, which is true if a fact's bit is set in a bitmap of the lookup keys."""
    page = F.pmod(F.shiftright(key_hash, 32), F.lit(num_pages))
    bit = F.pmod(key_hash, F.lit(_PAGE_BITS))
    # Shuffle bit positions, since each task's partial aggregate would be as large as the bitmap.
    bit_positions = (
        lookup.select(page.alias("_page"), bit.alias("_bit"))
        .distinct()
        .repartition("_page")
    )
    bitmap = bit_positions.groupBy("_page").agg(
        F.bitmap_construct_agg("_bit").alias("_bits")
    )
    joined = facts.join(F.broadcast(checkpoint(bitmap)), page == F.col("_page"), "left")
    byte = F.substring("_bits", F.shiftright(bit, 3).cast("int") + 1, 1)
    is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int"))
    return joined.withColumn("_may_match", is_set.eqNullSafe(1)).drop("_page", "_bits")


def tiled_cross_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Cross join two DataFrames, for results that require the full Cartesian product.

    The right side is hashed into tiles of a few hundred rows, and each left row is replicated per
    tile. This gives an equi-join with bounded work per key, so neither side has to fit in memory.
    """
    return _join_tiles(left, checkpoint_with_size(right))


def unordered_pairs(df: DataFrame, id_col: str) -> DataFrame:
    """Return all unordered row pairs, with columns prefixed ``a_`` (the smaller ID) and ``b_``.

    The output size is quadratic, so use this only for catalogue-sized inputs where every pair
    is required. To find nearby pairs use ``spatial.radius_join``.
    """
    sized = checkpoint_with_size(df)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(1 + sized.count**2 // _PAIRS_PER_TASK, 4 * parallelism)
    partitioned = (
        sized.rows.repartition(num_partitions, id_col)
        if num_partitions > 1
        else sized.rows
    )
    left = partitioned.toDF(*(f"a_{name}" for name in df.columns))
    right = sized.rows.toDF(*(f"b_{name}" for name in df.columns))
    pairs = _join_tiles(left, replace(sized, rows=right))
    return pairs.filter(F.col(f"a_{id_col}") < F.col(f"b_{id_col}"))


def _join_tiles(left: DataFrame, right: SizedCheckpoint) -> DataFrame:
    num_tiles = max(1, math.ceil(right.count / _TILE_ROWS))
    tiled = right.rows.withColumn("_tile", _hash_bucket(right.rows, num_tiles))
    replicated = left.withColumn("_tile", explode_range(0, num_tiles - 1))
    return _join(replicated, replace(right, rows=tiled), ["_tile"], "inner", None).drop(
        "_tile"
    )


def select_first_available(sources: Sequence[DataFrame], key_col: str) -> DataFrame:
    """For each value of ``key_col``, return all rows from the first source that contains it.

    Sources are never mixed within a key. They are materialized once, so the result is cheap
    to read again.
    """
    ranked = (
        df.withColumn("_priority", F.lit(priority))
        for priority, df in enumerate(sources)
    )
    candidates = materialize_to_parquet(union_all(ranked))
    min_priorities = candidates.groupBy(key_col).agg(
        F.min("_priority").alias("_priority")
    )
    return join_lookup(
        candidates, min_priorities, [key_col, "_priority"], "left_semi"
    ).drop("_priority")
