"""Airport summary and directory reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import code_or_default, type_label


def airports_by_type(airports: DataFrame) -> DataFrame:
    """Return counts and bounding boxes by country and type, with country totals as type ``all``."""
    bounds = [
        agg_func(axis).alias(f"{prefix}_{axis}")
        for axis in ("latitude", "longitude")
        for prefix, agg_func in (("min", F.min), ("max", F.max))
    ]
    grain = ["iso_country", "airport_type"]
    summary = airports.groupingSets([grain, ["iso_country"]], *grain).agg(
        F.count("*").alias("airports"),
        F.count_if("has_scheduled_service").alias("scheduled"),
        *bounds,
    )
    return summary.fillna({"airport_type": "all"})


def airport_directory(airports: DataFrame) -> DataFrame:
    """Format airports for display, using a dash for missing IATA codes."""
    return airports.select(
        "ident",
        "name",
        code_or_default(F.col("iata_code"), F.lit("—")).alias("iata_label"),
        "municipality",
        type_label(F.col("airport_type")).alias("type_label"),
    )
