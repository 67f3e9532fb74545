"""Predict whether a flight with an unknown origin is international.

The features are flight duration and destination. Naive Bayes over the two gives a prior for each
combination, which is then updated with any counts observed for that combination. The model is a
table of counts, so training is one aggregation and scoring is a lookup.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import zero_if_null, total
from skyledger.operators.joins import join_lookup
from skyledger.storage.history import ARRIVALS
from skyledger.storage.scratch import checkpoint, materialize_to_parquet

_BANDS_PER_DOUBLING = 4
_UNKNOWN_DURATION_BAND = -1

# Strength of the prior, as a pseudo-count of flights.
_PRIOR_FLIGHTS = 5

_GROUPINGS = {
    "band": ["band"],
    "airport": ["arrival_airport_icao"],
    "both": ["arrival_airport_icao", "band"],
}


def _duration_band() -> Column:
    seconds = F.try_subtract("last_seen", "first_seen")
    band = F.floor(F.log2(seconds) * _BANDS_PER_DOUBLING)
    return F.when(seconds > 0, band).otherwise(_UNKNOWN_DURATION_BAND)


def train(examples: DataFrame) -> DataFrame:
    """Count all (``seen``) and international (``abroad``) flights per airport and duration band."""
    grouped = examples.groupBy("arrival_airport_icao", _duration_band().alias("band"))
    return checkpoint(
        grouped.agg(
            F.count("*").alias("seen"), F.count_if("is_international").alias("abroad")
        )
    )


def score(flights: DataFrame, model: DataFrame) -> DataFrame:
    """Add each flight's ``probability`` of being international, without using its origin."""
    features = flights.withColumn("band", _duration_band())
    for grouping, keys in _GROUPINGS.items():
        counts = model.groupBy(keys).agg(
            F.sum("seen").alias(f"{grouping}_seen"),
            F.sum("abroad").alias(f"{grouping}_abroad"),
        )
        features = join_lookup(features, counts, keys, "left")

    def smoothed_rate(grouping: str, prior: Column) -> Column:
        num_international = zero_if_null(f"{grouping}_abroad")
        num_flights = zero_if_null(f"{grouping}_seen")
        return (num_international + prior * _PRIOR_FLIGHTS) / (
            num_flights + _PRIOR_FLIGHTS
        )

    base_rate = F.lit(
        model.select((total("abroad") + 1) / (total("seen") + 2)).first()[0]
    )
    band_rate = smoothed_rate("band", base_rate)
    airport_rate = smoothed_rate("airport", base_rate)
    positive_score = band_rate * airport_rate / base_rate
    negative_score = (1 - band_rate) * (1 - airport_rate) / (1 - base_rate)
    probability = smoothed_rate(
        "both", positive_score / (positive_score + negative_score)
    )
    return features.select(*flights.columns, probability.alias("probability"))


def predict_international(
    flights: DataFrame, airports: DataFrame, country: str, train_before: int
) -> DataFrame:
    """Train on labelled flights that landed before the ``train_before`` epoch and score the rest.

    ``split`` is ``test`` where a known origin gives a label for evaluation, otherwise ``unknown``.
    """
    labels = airports.select(
        F.col("ident").alias("est_departure_airport"),
        (F.col("iso_country") != country).alias("is_international"),
    )
    has_label = F.col("is_international").isNotNull()
    split = (
        F.when(has_label & (F.col("last_seen") < train_before), "train")
        .when(has_label, "test")
        .otherwise("unknown")
    )
    labelled = materialize_to_parquet(
        join_lookup(flights, labels, ["est_departure_airport"], "left").select(
            *ARRIVALS.key, "last_seen", split.alias("split"), "is_international"
        )
    )
    is_train = F.col("split") == "train"
    scored = score(labelled.filter(~is_train), train(labelled.filter(is_train)))
    return scored.drop("last_seen").withColumn("predicted", F.col("probability") >= 0.5)
