"""Dashboard header summaries. Each returns exactly one row, even for empty inputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import total
from skyledger.functions.time import format_local_time, epoch_to_timestamp
from skyledger.reports.congestion import AIRCRAFT_COUNT_COLUMN, top_congested


def headline_kpis(
    airports: DataFrame, recent_arrivals: DataFrame, congestion: DataFrame
) -> DataFrame:
    """Return airport, scheduled airport, pair and arrival counts, and the busiest airport now."""
    scheduled_count = F.count_if("has_scheduled_service")
    busiest_airport = top_congested(congestion, k=1).select(
        F.format_string("%s · %d aircraft", "iata_code", AIRCRAFT_COUNT_COLUMN)
    )
    counts = airports.agg(
        F.count("*").alias("airports"),
        scheduled_count.alias("scheduled_airports"),
        F.shiftright(scheduled_count * (scheduled_count - 1), 1).alias(
            "distance_pairs"
        ),
    )
    return counts.withColumns(
        {
            "recent_arrivals": recent_arrivals.select(total("arrivals_7d")).scalar(),
            "busiest_now": F.coalesce(busiest_airport.scalar(), F.lit("quiet now")),
        }
    )


def run_metadata(
    live_states: DataFrame, recent_arrivals: DataFrame, as_of: int
) -> DataFrame:
    """Return the refresh time, whether recent arrivals exist and the snapshot's source."""
    source = live_states.agg(
        F.coalesce(F.min("source"), F.lit("unknown")).alias("aircraft_source")
    )
    return source.select(
        format_local_time(epoch_to_timestamp(F.lit(as_of)), "UTC").alias(
            "generated_at_utc"
        ),
        recent_arrivals.exists().alias("arrivals_available"),
        "aircraft_source",
    )
