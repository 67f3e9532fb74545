"""Reports on arrival counts and flight origins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import rounded_ratio, total
from skyledger.functions.text import with_qualifier
from skyledger.functions.time import format_local_time
from skyledger.operators.joins import join_lookup
from skyledger.operators.ordering import with_rank, top_k
from skyledger.storage.scratch import checkpoint


def trim_edge_days(daily_arrivals: DataFrame, min_dates: int = 4) -> DataFrame:
    """Drop rows with a null date or on the table's first or last date, which are partial days.

    The first and last dates are kept if there are fewer than ``min_dates`` distinct dates.
    """
    dated_arrivals = checkpoint(
        daily_arrivals.filter(F.col("arrival_date").isNotNull())
    )
    boundary_dates = F.when(
        F.count("*") >= min_dates, F.array(F.min("arrival_date"), F.max("arrival_date"))
    )
    partial_days = (
        dated_arrivals.select("arrival_date")
        .distinct()
        .select(F.explode(boundary_dates).alias("arrival_date"))
    )
    return join_lookup(dated_arrivals, partial_days, ["arrival_date"], "left_anti")


def arrivals_detail(recent_arrivals: DataFrame, zone: str) -> DataFrame:
    """Format the earliest and latest arrival timestamps in local time, to minute precision."""
    time_columns = ("earliest_arrival", "latest_arrival")
    return recent_arrivals.withColumns(
        {c: format_local_time(F.col(c), zone, seconds=False) for c in time_columns}
    )


def origin_split(routes: DataFrame) -> DataFrame:
    """Return one row with domestic/international shares of known-origin flights and the top route."""
    flights = F.col("flights")
    is_international = F.col("is_international")
    international_flights = total(F.when(is_international, flights))
    international_pct = rounded_ratio(
        international_flights * 100, F.sum(flights), half_even=True
    ).cast("int")
    sort_key = F.struct(
        -flights, "arrival_airport_icao", "origin_ident", "arrival_airport_name"
    )
    return routes.agg(
        F.count("*").alias("routes"),
        total(flights).alias("known_flights"),
        international_flights.alias("international_flights"),
        total(F.when(~is_international, flights)).alias("domestic_flights"),
        international_pct.alias("international_pct"),
        (100 - international_pct).alias("domestic_pct"),
        F.min_by("origin_name", sort_key).alias("top_origin_name"),
        F.min_by("origin_country", sort_key).alias("top_origin_country"),
        F.min_by("arrival_airport_name", sort_key).alias("top_destination_name"),
        F.max(flights).alias("top_flights"),
    )


def top_origins(routes: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` origin airports by flight count, with display labels."""
    flight_type = F.when(F.col("is_international"), "International").otherwise(
        "Domestic"
    )
    origins = routes.groupBy(
        "origin_ident",
        with_qualifier(F.col("origin_name"), F.col("origin_country")).alias("label"),
        flight_type.alias("flight_type"),
    ).agg(F.sum("flights").alias("flights"))
    return top_k(origins, k, [F.desc("flights"), "origin_ident"])


def flights_by_country(routes: DataFrame, home_country: str, k: int = 12) -> DataFrame:
    """Rank all origin countries by flight count and flag the top ``k`` for the chart."""
    country = F.col("origin_country")
    domestic_label = with_qualifier(country, F.lit("Domestic"))
    label = F.when(country == home_country, domestic_label).otherwise(country)
    countries = routes.groupBy(country, label.alias("label")).agg(
        F.sum("flights").alias("flights")
    )
    return with_rank(countries, [F.desc("flights"), country]).withColumn(
        f"in_top_{k}", F.col("rank_no") <= k
    )
