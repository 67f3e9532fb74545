"""Airline share of each airport's arrivals, inferred from callsigns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_AIRPORT_COLUMN = "arrival_airport_icao"


def airline_shares(flights: DataFrame) -> DataFrame:
    """Compute flight count, distinct aircraft, flight share and rank per destination and airline.

    An airline callsign starts with a three-letter uppercase code followed by a digit. Other
    flights get a null airline, which has a share but no rank. Each window partition holds at most
    one row per possible code.
    """
    callsign = F.col("callsign")
    airline = F.when(callsign.rlike(r"\A[A-Z]{3}[0-9]"), F.substring(callsign, 1, 3))
    counts = flights.groupBy(_AIRPORT_COLUMN, airline.alias("airline")).agg(
        F.count("*").alias("flights"), F.count_distinct("icao24").alias("aircraft")
    )
    airport_window = Window.partitionBy(_AIRPORT_COLUMN)
    has_airline = F.col("airline").isNotNull()
    rank = F.row_number().over(
        airport_window.orderBy(~has_airline, F.desc("flights"), "airline")
    )
    share = F.col("flights") / F.sum("flights").over(airport_window)
    return counts.withColumns({"share": share, "rank_no": F.when(has_airline, rank)})
