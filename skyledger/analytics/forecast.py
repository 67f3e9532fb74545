"""Seven-day forecast of daily arrivals from each airport's volume and weekday seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.numbers import zero_if_null, total
from skyledger.functions.time import floor_div, epoch_to_timestamp, local_date
from skyledger.operators.joins import explode_range
from skyledger.storage.scratch import checkpoint

_AIRPORT_COLUMN = "arrival_airport_icao"

# Weighted flight count above which an airport's own seasonality outweighs the pooled seasonality.
_POOLING_FLIGHTS = 3000

# Collection is assumed to start on the first day with this fraction of the peak weighted count.
# Earlier flights are timestamp outliers: they are counted, but the empty days after them are not.
_FIRST_DAY_SHARE = 0.01


def forecast_week(
    flights: DataFrame, zone: str, first_day: date, half_life_weeks: float = 8
) -> DataFrame:
    """Forecast seven days from ``first_day`` using all earlier days, exponentially weighted.

    Every airport with an earlier flight gets seven rows, each with the ``actual`` count and a
    seasonal naive ``baseline``, the count one week earlier. Days without flights count as 0,
    except those before collection began. A small airport's weekday seasonality is mostly noise,
    so it is shrunk towards the pooled seasonality of all airports.
    """
    day_offset = F.col("ahead")
    decay = 0.5 ** (1 / half_life_weeks)
    age_weeks = -floor_div(day_offset, 7) - 1
    arrival_offset = F.datediff(
        local_date(epoch_to_timestamp(F.col("last_seen")), zone), F.lit(first_day)
    )
    daily = checkpoint(
        flights.groupBy(_AIRPORT_COLUMN, arrival_offset.alias("ahead"))
        .count()
        .filter(day_offset < 7)
        .withColumn("slot", F.pmod(day_offset, F.lit(7)))
        .withColumn(
            "weighted", F.when(day_offset < 0, F.col("count") * F.pow(decay, age_weeks))
        )
    )
    weight_sums, seasonality = _compute_weekday_seasonality(
        daily.filter(day_offset < 0), decay
    )

    def count_flights_if(condition: Column) -> Column:
        return total(F.when(condition, F.col("count")))

    counts = daily.groupBy(_AIRPORT_COLUMN, "slot").agg(
        count_flights_if(day_offset >= 0).alias("actual"),
        count_flights_if(day_offset.between(-7, -1)).alias("baseline"),
        total("weighted").alias("learned"),
    )
    date_spine = (
        daily.filter(day_offset < 0)
        .select(_AIRPORT_COLUMN)
        .distinct()
        .withColumn("slot", explode_range(0, 6))
    )
    airport_window = Window.partitionBy(_AIRPORT_COLUMN)
    airport_estimate = zero_if_null("learned") / F.get(F.lit(weight_sums), "slot")
    pooled_estimate = F.sum(airport_estimate).over(airport_window) * F.get(
        F.lit(seasonality), "slot"
    )
    weighted_flights = F.sum(zero_if_null("learned")).over(airport_window)
    airport_weight = weighted_flights / (weighted_flights + _POOLING_FLIGHTS)
    return date_spine.join(counts, [_AIRPORT_COLUMN, "slot"], "left").select(
        _AIRPORT_COLUMN,
        F.date_add(F.lit(first_day), "slot").alias("arrival_date"),
        zero_if_null("actual").alias("actual"),
        zero_if_null("baseline").alias("baseline"),
        (
            airport_weight * airport_estimate + (1 - airport_weight) * pooled_estimate
        ).alias("forecast"),
    )


def _compute_weekday_seasonality(
    history: DataFrame, decay: float
) -> tuple[list[float], list[float]]:
    """Return each weekday's total weight over observed days and its share of weekly flights."""
    daily = history.groupBy("ahead", "slot").agg(F.sum("weighted").alias("flights"))
    is_collecting = (
        F.col("flights") >= _FIRST_DAY_SHARE * daily.select(F.max("flights")).scalar()
    )
    flagged = daily.withColumn("observed", F.when(is_collecting, F.col("ahead")))
    slot_stats = (
        flagged.groupBy("slot").agg(F.sum("flights"), F.min("observed")).collect()
    )
    start_offset = min((earliest or 0 for _, _, earliest in slot_stats), default=0)
    totals = {slot: count for slot, count, _ in slot_stats}
    week_counts = [max((slot - start_offset) // 7, 1) for slot in range(7)]
    weight_sums = [(1 - decay**num_weeks) / (1 - decay) for num_weeks in week_counts]
    means = [totals.get(slot, 0) / weight_sums[slot] for slot in range(7)]
    return weight_sums, [mean / (sum(means) or 1) for mean in means]
