"""Detect congestion anomalies and distinguish them from feed outages.

A surge affects one airport while global traffic stays normal. An outage reduces the whole
snapshot, so it is detected from the global position count and excluded from congestion baselines.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.numbers import zero_if_null
from skyledger.functions.time import epoch_to_timestamp, local_timestamp
from skyledger.operators.joins import join_lookup
from skyledger.quality.checks import is_recent_epoch
from skyledger.settings import Settings
from skyledger.storage.scratch import checkpoint

_BLOCK_HOURS = 6
_TIME_SLOT_COLUMNS = ["weekday", "from_hour"]

# Snapshots a time slot needs before its own history takes precedence over the fallback estimate.
_MIN_SNAPSHOTS = 3

# A snapshot with less than this fraction of the usual position count is considered partial.
_OUTAGE_COVERAGE = 0.5

# Lower bound on the expected count, so one aircraft at an idle airport is not flagged as a surge.
_MIN_EXPECTED_COUNT = 0.25

# Ratio of standard deviation to mean absolute deviation for a normal distribution.
_DEVIATION_RATIO = 1.2533


def _poisson_deviance_residual(observed: Column, expected: Column) -> Column:
    """Return the deviance residual, roughly standard normal if ``observed`` is a Poisson count."""
    mean = F.when(expected < _MIN_EXPECTED_COUNT, _MIN_EXPECTED_COUNT).otherwise(
        expected
    )
    log_term = F.when(observed > 0, observed * F.log(observed / mean)).otherwise(0.0)
    return F.signum(observed - expected) * F.sqrt(2 * F.abs(log_term - observed + mean))


def assess_snapshot_health(
    states: DataFrame, settings: Settings, threshold: float = 4.0
) -> DataFrame:
    """Compare each snapshot's position count with the median for its weekday and time of day.

    ``states`` holds the latest raw states, with or without a position. ``feed_status`` is
    ``bad_clock``, ``feed_outage`` or ``healthy``; a snapshot with no positions is an outage.
    """
    local_ts = local_timestamp(F.col("snapshot_at"), settings.zone)
    has_coords = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    snapshots = checkpoint(
        states.groupBy(epoch_to_timestamp(F.col("snapshot_ts")).alias("snapshot_at"))
        .agg(
            F.count_if(has_coords).alias("positions"),
            F.min("snapshot_ts").alias("snapshot_ts"),
        )
        .select(
            "snapshot_at",
            (F.weekday(local_ts) + 1).alias("weekday"),
            (F.hour(local_ts) - F.hour(local_ts) % _BLOCK_HOURS).alias("from_hour"),
            "positions",
            F.expr(is_recent_epoch("snapshot_ts", settings.as_of).violation).alias(
                "bad_clock"
            ),
        )
    )
    valid_snapshots = snapshots.filter(~F.col("bad_clock"))
    median = F.percentile_approx("positions", 0.5)
    slot_median = F.when(F.count("*") >= _MIN_SNAPSHOTS, median)
    by_slot = valid_snapshots.groupBy(_TIME_SLOT_COLUMNS).agg(slot_median.alias("slot"))
    by_hour = valid_snapshots.groupBy("from_hour").agg(median.alias("hour"))
    positions = F.col("positions")
    baseline = F.coalesce("slot", "hour")
    coverage = F.try_divide(positions, baseline)
    is_partial = (coverage < _OUTAGE_COVERAGE) & (
        _poisson_deviance_residual(positions, baseline) <= -threshold
    )
    is_outage = is_partial | (positions == 0)
    status = F.when(F.col("bad_clock"), "bad_clock").when(is_outage, "feed_outage")
    return (
        snapshots.join(by_slot, _TIME_SLOT_COLUMNS, "left")
        .join(by_hour, "from_hour", "left")
        .select(
            "snapshot_at",
            *_TIME_SLOT_COLUMNS,
            "positions",
            baseline.alias("usual_positions"),
            coverage.alias("feed_coverage"),
            status.otherwise("healthy").alias("feed_status"),
        )
    )


def detect_congestion_anomalies(
    history: DataFrame, health: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Return the congestion series with an ``expected`` count, ``score`` and ``verdict`` per row.

    The expected count is the airport's leave-one-out mean over healthy snapshots in the same time
    slot, shrunk towards its usual share of global traffic when the sample is small. The score is
    in standard deviations, adjusted for each airport's overdispersion. The verdict is
    ``surge``, ``lull`` or ``normal``, or the ``feed_status`` of an unhealthy snapshot.
    """
    aircraft = F.col("aircraft_within_50km")
    baseline = F.col("usual_positions")
    is_healthy = F.col("feed_status") == "healthy"
    series = checkpoint(
        join_lookup(
            history.select("ident", "snapshot_at", aircraft), health, ["snapshot_at"]
        )
    )
    slot_stats = (
        series.filter(is_healthy)
        .groupBy("ident", *_TIME_SLOT_COLUMNS)
        .agg(
            F.count("*").alias("slot_snapshots"),
            F.sum(aircraft).alias("slot_aircraft"),
            F.sum(F.sum(aircraft))
            .over(Window.partitionBy("ident"))
            .alias("all_aircraft"),
            F.sum(F.sum(baseline)).over(Window.partitionBy("ident")).alias("all_usual"),
        )
    )

    def leave_one_out(total_column: str, row_value: Column | int) -> Column:
        return zero_if_null(total_column) - zero_if_null(F.when(is_healthy, row_value))

    share = F.try_divide(
        leave_one_out("all_aircraft", aircraft), leave_one_out("all_usual", baseline)
    )
    expected = (
        leave_one_out("slot_aircraft", aircraft) + share * baseline * _MIN_SNAPSHOTS
    ) / (leave_one_out("slot_snapshots", 1) + _MIN_SNAPSHOTS)
    residuals = (
        join_lookup(series, slot_stats, ["ident", *_TIME_SLOT_COLUMNS], "left")
        .withColumn("expected", expected)
        .withColumn("surprise", _poisson_deviance_residual(aircraft, F.col("expected")))
    )
    stddev = F.avg(F.when(is_healthy, F.abs("surprise"))) * _DEVIATION_RATIO
    dispersion = residuals.groupBy("ident").agg(
        F.greatest(stddev, F.lit(1.0)).alias("spread")
    )
    verdict = (
        F.when(~is_healthy, F.col("feed_status"))
        .when(F.col("score") >= threshold, "surge")
        .when(F.col("score") <= -threshold, "lull")
        .otherwise("normal")
    )
    return (
        join_lookup(residuals, dispersion, ["ident"])
        .withColumn("score", F.col("surprise") / F.col("spread"))
        .select(
            "ident",
            "snapshot_at",
            *_TIME_SLOT_COLUMNS,
            aircraft,
            "expected",
            "score",
            "feed_coverage",
            verdict.alias("verdict"),
        )
    )
