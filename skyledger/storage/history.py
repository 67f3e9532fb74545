"""Parquet history of collected states and arrivals, keeping the latest collection of each key."""

from collections import Counter, defaultdict
from collections.abc import Container
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.time import (
    epoch_to_timestamp,
    local_date,
    period_start,
    utc_month,
)
from skyledger.operators.dedupe import (
    latest_per_key,
    sorted_greatest_per_key,
    deduplicate_hot_keys,
)
from skyledger.schemas import INPUTS, conform_to_schema, build_schema
from skyledger.storage.table import Table

MONTH_COLUMN = "collected_month"
PERIOD_COLUMN = "event_period"

# Events outside this range share one partition, so bad timestamps can't inflate the partition count.
_VALID_DATE_RANGE = (date(2000, 1, 1), date(2099, 12, 31))
_UNDATED_PARTITION = "undated"


def month_partition(collected_at: Column) -> Column:
    """Return the UTC month partition value for a collection time in epoch seconds."""
    return F.coalesce(utc_month(collected_at), F.lit(_UNDATED_PARTITION))


@dataclass(frozen=True)
class Dataset:
    """Deduplication and partitioning settings for a record type that is collected repeatedly.

    Attributes:
        name: Name of its history folder.
        table: Name of its raw table.
        key: Columns that identify a record; nulls compare equal.
        grouping: The key columns with the highest cardinality first, for fast aggregation.
        precedence: Columns that rank a record's versions. The greatest is kept; nulls rank lowest.
        event_time: The key column holding the event time, in epoch seconds.
        grain: Event-time span of one partition, roughly what one collection covers.
    """

    name: str
    table: str
    key: tuple[str, ...]
    grouping: tuple[str, ...]
    precedence: tuple[str, ...]
    event_time: str
    grain: str

    @property
    def schema(self) -> StructType:
        """The declared schema of a collected record."""
        return INPUTS[self.table]

    def latest(self, df: DataFrame) -> DataFrame:
        """Return the most recently collected version of each record."""
        return latest_per_key(
            df.select(self.schema.names), self.grouping, "collected_at"
        )

    def period_of(self, timestamp: Column) -> Column:
        """Return the period partition value for a timestamp: the period's UTC start date."""
        return self.period_of_date(local_date(timestamp, "UTC"))

    def period_of_date(self, day: Column) -> Column:
        """Return the period partition value for a date."""
        return F.coalesce(
            self.first_date(day).cast("string"), F.lit(_UNDATED_PARTITION)
        )

    def first_date(self, day: Column) -> Column:
        """Return the start date of the period containing ``day``, or null if it is undated."""
        return F.when(day.between(*_VALID_DATE_RANGE), period_start(day, self.grain))


STATES = Dataset(
    name="aircraft_states",
    table="state_history",
    key=("icao24", "snapshot_ts"),
    grouping=("icao24", "snapshot_ts"),
    precedence=(
        "collected_at",
        "callsign",
        "origin_country",
        "longitude",
        "latitude",
        "baro_altitude",
        "on_ground",
        "velocity",
        "source",
    ),
    event_time="snapshot_ts",
    grain="day",
)

ARRIVALS = Dataset(
    name="arrivals",
    table="arrival_history",
    key=("icao24", "arrival_airport_icao", "first_seen"),
    grouping=("first_seen", "icao24", "arrival_airport_icao"),
    precedence=("collected_at", "last_seen", "est_departure_airport", "callsign"),
    event_time="first_seen",
    grain="week",
)

DATASETS = (STATES, ARRIVALS)


class History:
    """A table with one row per key in each UTC collection month, or overall if not ``monthly``.

    Rows are also partitioned by event period. The event time is part of the key, so all versions
    of a record fall in the same period and a merge rewrites only the affected periods.
    Its cost scales with the new data, not with the size of the month or of the history.
    """

    def __init__(
        self, spark: SparkSession, path: str, dataset: Dataset, monthly: bool = True
    ):
        self.dataset = dataset
        self._scope = [MONTH_COLUMN] if monthly else []
        self._folders = [*self._scope, PERIOD_COLUMN]
        schema = build_schema(dataset.schema, **dict.fromkeys(self._folders, "string"))
        self.table = Table(spark, path, schema, self._folders)

    def read(self, partitions: list[str] | None = None) -> DataFrame:
        """Read the stored rows. A key collected in two months appears in both; see ``latest``."""
        return self.table.read(partitions).select(
            *self._scope, *self.dataset.schema.names
        )

    def periods(self) -> dict[str, list[str]]:
        """Map each event period to its paths, which change whenever a merge rewrites the period."""
        paths_by_period = defaultdict(list)
        for partition, path in sorted(self.table.folders().items()):
            paths_by_period[_parse_period(partition)].append(path)
        return dict(paths_by_period)

    def latest(self, periods: Container[str] | None = None) -> DataFrame:
        """Return the latest row per key across all months, optionally limited to ``periods``.

        Duplicate keys can occur only in a period that was collected in several months, so only
        those periods are shuffled.
        """
        partitions = [
            p
            for p in self.table.folders()
            if periods is None or _parse_period(p) in periods
        ]
        month_counts = Counter(map(_parse_period, partitions))
        multi_month = [
            partition
            for partition in partitions
            if month_counts[_parse_period(partition)] > 1
        ]
        single_month = [
            partition
            for partition in partitions
            if month_counts[_parse_period(partition)] == 1
        ]
        return self.dataset.latest(self.read(multi_month)).unionByName(
            self.read(single_month).drop(MONTH_COLUMN)
        )

    def merge(self, updates_df: DataFrame) -> list[str]:
        """Upsert ``updates_df``, which is read several times, and return the rewritten partitions.

        The row kept for each key depends only on the data, so merges are idempotent and
        order-independent. An interrupted merge publishes nothing, and an empty one is a no-op.
        """
        df = self._with_month(conform_to_schema(updates_df, self.dataset.schema))
        version = self.table.version()
        if version:
            affected_partitions = self._partitions_of(df)
            if not affected_partitions:
                return []
            df = self.read(affected_partitions).unionByName(df)
        load = self.table.write(self._winners_in_order(df))
        if load:
            self.table.publish(load, onto=version)
        return list(load)

    def _winners_in_order(self, df: DataFrame) -> DataFrame:
        """Deduplicate, add partition columns and order rows for writing, in one shuffle and sort.

        Range partitioning by period and key means each task writes few files, while a large period
        is still split across tasks. Partition values are costly to format, so they are added only
        after the shuffle.
        """
        dataset = self.dataset
        reduced_df = deduplicate_hot_keys(
            df, [*dataset.grouping, *self._scope], dataset.precedence
        )
        start_date = dataset.first_date(
            local_date(epoch_to_timestamp(F.col(dataset.event_time)), "UTC")
        )
        dated_df = reduced_df.select(*dataset.schema.names, start_date.alias("_start"))
        repartitioned_df = dated_df.repartitionByRange("_start", *dataset.key)
        with_period_df = self._with_month(repartitioned_df).withColumn(
            PERIOD_COLUMN, dataset.period_of_date(F.col("_start"))
        )
        key_columns = [*self._folders, *dataset.key, "_start"]
        deduplicated_df = sorted_greatest_per_key(
            with_period_df, key_columns, dataset.precedence
        )
        return deduplicated_df.select(self.table.schema.names)

    def _with_month(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(MONTH_COLUMN, month_partition(F.col("collected_at")))
            if self._scope
            else df
        )

    def _with_period(self, df: DataFrame) -> DataFrame:
        event_ts = epoch_to_timestamp(F.col(self.dataset.event_time))
        return df.withColumn(PERIOD_COLUMN, self.dataset.period_of(event_ts))

    def _partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the partition names in ``df``. The date range, not row count, bounds their number."""
        partition_rows = (
            self._with_period(df).select(self._folders).distinct().collect()
        )
        return [
            "/".join(f"{name}={row[name]}" for name in self._folders)
            for row in partition_rows
        ]


def _parse_period(partition: str) -> str:
    return partition.rpartition("=")[2]
