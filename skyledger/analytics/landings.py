"""Landing time analytics: peak hours, correlation with congestion and point-in-time backfills."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.time import floor_div, epoch_to_timestamp
from skyledger.operators.dedupe import latest_per_key
from skyledger.operators.joins import join_lookup, union_all
from skyledger.operators.temporal import interval_join, with_window_sum
from skyledger.settings import DAY, HOUR
from skyledger.storage.history import ARRIVALS
from skyledger.storage.scratch import checkpoint

_AIRPORT_COLUMN = "arrival_airport_icao"


def _count_landings_per_second(flights: DataFrame) -> DataFrame:
    landed = flights.filter(F.col("last_seen").isNotNull())
    return landed.groupBy(_AIRPORT_COLUMN, F.col("last_seen").alias("second")).agg(
        F.count("*").alias("landings")
    )


def find_peak_hours(flights: DataFrame) -> DataFrame:
    """Find each airport's busiest 60-minute window starting at a landing (earliest if tied)."""
    rolling_counts = with_window_sum(
        _count_landings_per_second(flights),
        [_AIRPORT_COLUMN],
        "second",
        "landings",
        0,
        HOUR - 1,
        "in_hour",
    )
    peak_start = F.min_by("second", F.struct(-F.col("in_hour"), "second"))
    return rolling_counts.groupBy(_AIRPORT_COLUMN).agg(
        F.max("in_hour").alias("peak_arrivals"),
        epoch_to_timestamp(peak_start).alias("peak_start"),
        F.sum("landings").alias("arrivals"),
    )


def correlate_congestion_with_landings(
    history: DataFrame,
    airports: DataFrame,
    flights: DataFrame,
    tolerance_seconds: int = HOUR // 2,
) -> DataFrame:
    """Correlate nearby aircraft counts with the landings around each snapshot, per airport.

    Snapshots and landings are unioned into one timeline to avoid a range join.
    """
    airport_codes = airports.select("ident", F.col("icao_code").alias(_AIRPORT_COLUMN))
    snapshots = join_lookup(history, airport_codes, ["ident"]).select(
        "ident",
        _AIRPORT_COLUMN,
        F.unix_seconds("snapshot_at").alias("second"),
        F.col("aircraft_within_50km").alias("aircraft"),
    )
    timeline = union_all([snapshots, _count_landings_per_second(flights)])
    windowed = with_window_sum(
        timeline,
        [_AIRPORT_COLUMN],
        "second",
        "landings",
        tolerance_seconds,
        tolerance_seconds,
        "around",
    )

    def nonzero_stddev(name: str) -> Column:
        return F.when(F.min(name) < F.max(name), F.stddev_pop(name))

    correlation = F.covar_pop("aircraft", "around") / (
        nonzero_stddev("aircraft") * nonzero_stddev("around")
    )
    return (
        windowed.filter(F.col("ident").isNotNull())
        .groupBy("ident")
        .agg(
            F.count("*").alias("snapshots"),
            F.sum("aircraft").alias("aircraft_total"),
            F.sum("around").alias("landings_total"),
            correlation.alias("correlation"),
        )
    )


def backfill_recent_arrivals(history: DataFrame, days: int = 7) -> DataFrame:
    """Backfill the trailing arrival count as of the end of each UTC collection day.

    To avoid replaying the history for each day, every flight version gets a validity interval:
    from its collection until it is superseded or leaves the window. Identical intervals are
    pre-aggregated before the join with report dates. Out-of-range collection timestamps produce
    no report date.
    """
    versions = history.select(*ARRIVALS.key, "last_seen", "collected_at").withColumn(
        "since", floor_div(F.col("collected_at"), DAY)
    )
    superseded_day = F.lead("since").over(
        Window.partitionBy(*ARRIVALS.grouping).orderBy("since")
    )
    expiry_day = floor_div(F.col("last_seen"), DAY) + days
    intervals = checkpoint(
        latest_per_key(versions, [*ARRIVALS.grouping, "since"], "collected_at")
        .withColumn("until", F.least(superseded_day, expiry_day) - 1)
        .filter(F.col("last_seen").isNotNull())
        .groupBy(_AIRPORT_COLUMN, "since", "until")
        .count()
    )
    valid_versions = versions.filter(
        epoch_to_timestamp(F.col("collected_at")).isNotNull()
    )
    report_days = valid_versions.select(F.col("since").alias("day")).distinct()
    counts = interval_join(intervals, report_days, [], "since", "until", "day", width=1)
    report_date = F.date_from_unix_date(F.col("day").cast("int")).alias("report_date")
    return counts.groupBy(report_date, _AIRPORT_COLUMN).agg(
        F.sum("count").alias("arrivals_7d")
    )
