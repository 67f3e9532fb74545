"""The date spine that time-based metrics are reported on."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.time import to_epoch_day

FIRST_DAY = date(2020, 1, 1)
LAST_DAY = date(2030, 12, 31)


def date_spine(
    spark: SparkSession, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Generate one ``date_day`` row per date from ``start`` to ``end``, inclusive."""
    days = spark.range(to_epoch_day(start), to_epoch_day(end) + 1, numPartitions=1)
    return days.select(F.date_from_unix_date(F.col("id").cast("int")).alias("date_day"))
