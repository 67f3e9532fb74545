"""Route network analytics. Flights are aggregated by route before any join."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.geo import haversine_km
from skyledger.functions.time import epoch_to_timestamp, local_date
from skyledger.operators.graph import shortest_hops_to, node_weights, page_rank
from skyledger.settings import HOUR, Settings
from skyledger.storage.scratch import checkpoint

_ORIGIN = "est_departure_airport"
_DESTINATION = "arrival_airport_icao"

# Durations outside this range, in seconds, are tracking errors rather than flights.
PLAUSIBLE_DURATION = (600, 20 * HOUR)


def _aggregate_by_route(
    flights: DataFrame, airports: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate flights by route between two different known airports and add its ``km``."""
    airport_coords = airports.select("ident", "latitude", "longitude")
    return (
        flights.filter(F.col(_ORIGIN) != F.col(_DESTINATION))
        .groupBy(_ORIGIN, _DESTINATION)
        .agg(*aggregates)
        .join(airport_coords.toDF(_ORIGIN, "from_lat", "from_lon"), _ORIGIN)
        .join(airport_coords.toDF(_DESTINATION, "to_lat", "to_lon"), _DESTINATION)
        .withColumn("km", haversine_km("from_lat", "from_lon", "to_lat", "to_lon"))
    )


def build_route_network(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Build directed edges from ``src`` to ``dst``, with the flight count as ``weight``."""
    routes = _aggregate_by_route(flights, airports, F.count("*").alias("weight"))
    return routes.select(
        F.col(_ORIGIN).alias("src"), F.col(_DESTINATION).alias("dst"), "weight"
    )


def compute_airport_pagerank(network: DataFrame) -> DataFrame:
    """Compute each airport's inbound and outbound flight counts and PageRank ``score``."""
    ranks = page_rank(network).select("node", "inbound", "outbound", "score")
    return ranks.toDF("ident", "inbound_flights", "outbound_flights", "score")


def compute_legs_to_hub(network: DataFrame) -> DataFrame:
    """Find each airport's minimum ``legs`` and ``next_stop`` to the busiest destination, if any."""
    network = checkpoint(network)
    airports = node_weights(network)
    hub = airports.orderBy(F.desc("inbound"), "node").limit(1)
    shortest_paths = airports.join(shortest_hops_to(network, hub), "node", "left")
    return shortest_paths.select("node", "hops", "next_node").toDF(
        "ident", "legs", "next_stop"
    )


def count_departures_by_destination(
    flights: DataFrame, airports: DataFrame, settings: Settings
) -> DataFrame:
    """Count flights from each domestic airport by local departure date and destination."""
    domestic_airports = airports.filter(
        F.col("iso_country") == settings.country
    ).select("ident")
    countries = airports.select("ident", "iso_country").toDF(
        _DESTINATION, "destination_country"
    )
    day = local_date(epoch_to_timestamp(F.col("first_seen")), settings.zone)
    return (
        flights.groupBy(
            F.col(_ORIGIN).alias("ident"), day.alias("departure_date"), _DESTINATION
        )
        .agg(F.count("*").alias("flights"))
        .join(domestic_airports, "ident", "left_semi")
        .join(countries, _DESTINATION, "left")
        .select(
            F.col("ident").alias("origin_ident"),
            "departure_date",
            _DESTINATION,
            "destination_country",
            (F.col("destination_country") != settings.country).alias(
                "is_international"
            ),
            "flights",
        )
    )


def flight_time_model(
    flights: DataFrame,
    airports: DataFrame,
    min_flights: int = 10,
    min_span_km: float = 100.0,
) -> DataFrame:
    """Fit a least-squares regression of flight minutes on kilometres per destination, with RMSE.

    All flights on a route share a distance, so the count, mean and variance per route give the
    exact fit. Values are mean-centred before summing to keep near-perfect fits numerically stable.
    """
    duration_s = F.try_subtract("last_seen", "first_seen")
    routes = _aggregate_by_route(
        flights.filter(duration_s.between(*PLAUSIBLE_DURATION)),
        airports,
        F.count("*").alias("flights"),
        F.avg(duration_s / 60).alias("minutes"),
        F.var_pop(duration_s / 60).alias("variance"),
    ).filter(F.col("km").isNotNull())

    destination_window = Window.partitionBy(_DESTINATION)
    count = F.col("flights")
    km = F.col("km")
    minutes = F.col("minutes")

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * count).over(destination_window) / F.sum(count).over(
            destination_window
        )

    centred_km = km - F.col("mean_km")
    centred_minutes = minutes - F.col("mean_minutes")
    fitted = routes.withColumns(
        {"mean_km": weighted_mean(km), "mean_minutes": weighted_mean(minutes)}
    ).withColumn(
        "slope",
        F.try_divide(
            weighted_mean(centred_km * centred_minutes), weighted_mean(centred_km**2)
        ),
    )
    squared_error = (
        F.col("variance") + (centred_minutes - F.col("slope") * centred_km) ** 2
    )
    models = fitted.groupBy(_DESTINATION).agg(
        F.sum(count).alias("flights"),
        F.max(F.col("mean_minutes") - F.col("slope") * F.col("mean_km")).alias(
            "base_minutes"
        ),
        F.max("slope").alias("minutes_per_km"),
        F.sqrt(F.sum(squared_error * count) / F.sum(count)).alias("rmse_minutes"),
        (F.max(km) - F.min(km)).alias("span_km"),
    )
    return models.filter(
        (count >= min_flights) & (F.col("span_km") >= min_span_km)
    ).drop("span_km")
