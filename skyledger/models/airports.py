"""The airport dimension and pairwise airport distances."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import haversine_km
from skyledger.functions.numbers import round_to_one_decimal
from skyledger.functions.text import code_or_default
from skyledger.models.staging import stage_airports
from skyledger.operators.joins import unordered_pairs


def country_airports(catalog: DataFrame, country: str) -> DataFrame:
    """Build one country's airport dimension. Invalid rows for other countries can't fail it."""
    staged = stage_airports(catalog.filter(F.col("iso_country") == country))
    return staged.drop("continent", "iso_country")


def filter_scheduled(airports: DataFrame) -> DataFrame:
    """Return the airports with scheduled service."""
    return airports.filter("has_scheduled_service")


def airport_distances(airports: DataFrame) -> DataFrame:
    """Compute the great-circle distance for each pair of scheduled airports, rounded to 0.1 km."""
    scheduled = filter_scheduled(airports).select(
        "ident", "name", "latitude", "longitude"
    )
    distance = haversine_km("a_latitude", "a_longitude", "b_latitude", "b_longitude")
    return unordered_pairs(scheduled, "ident").select(
        F.col("a_ident").alias("airport_a"),
        F.col("a_name").alias("airport_a_name"),
        F.col("b_ident").alias("airport_b"),
        F.col("b_name").alias("airport_b_name"),
        round_to_one_decimal(distance).alias("distance_km"),
    )


def label_distances(distances: DataFrame, airports: DataFrame) -> DataFrame:
    """Add ``iata_a`` and ``iata_b``: each airport's IATA code, falling back to its ident."""
    labelled = distances
    for join_key, iata_col in (("airport_a", "iata_a"), ("airport_b", "iata_b")):
        iata_lookup = airports.select("ident", "iata_code").toDF(join_key, iata_col)
        labelled = labelled.join(iata_lookup, join_key, "left")
        labelled = labelled.withColumn(
            iata_col, code_or_default(F.col(iata_col), F.col(join_key))
        )
    return labelled.select(*distances.columns, "iata_a", "iata_b")
