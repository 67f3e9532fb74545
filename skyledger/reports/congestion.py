"""Reports on current and historical airport congestion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import join_lookup
from skyledger.operators.ordering import top_k
from skyledger.storage.scratch import checkpoint

AIRCRAFT_COUNT_COLUMN = "aircraft_within_50km"


def busy_airports(congestion: DataFrame) -> DataFrame:
    """Return airports with at least one aircraft nearby."""
    return congestion.filter(F.col(AIRCRAFT_COUNT_COLUMN) > 0)


def top_congested(congestion: DataFrame, k: int = 10) -> DataFrame:
    """Return up to ``k`` airports ranked by congestion, excluding those with no traffic."""
    active_airports = busy_airports(congestion).select(
        "ident", "name", "iata_code", AIRCRAFT_COUNT_COLUMN
    )
    return top_k(active_airports, k, [F.desc(AIRCRAFT_COUNT_COLUMN), "ident"])


def congestion_peaks(history: DataFrame) -> DataFrame:
    """Return ``peak`` congestion per IATA code. Airports without a code are grouped under ``''``."""
    return history.groupBy("iata_code").agg(F.max(AIRCRAFT_COUNT_COLUMN).alias("peak"))


def active_series(history: DataFrame) -> DataFrame:
    """Return the full time series, including zeros, for every IATA code with recorded traffic."""
    series = _materialize_series(history)
    return join_lookup(
        series, congestion_peaks(series).filter(F.col("peak") > 0), ["iata_code"]
    )


def top_peak_series(history: DataFrame, k: int = 6) -> DataFrame:
    """Return the full time series for the ``k`` IATA codes with the highest peaks."""
    series = _materialize_series(history)
    top_peaks = congestion_peaks(series).orderBy(F.desc("peak"), "iata_code").limit(k)
    return join_lookup(series, top_peaks, ["iata_code"])


def _materialize_series(history: DataFrame) -> DataFrame:
    """Checkpoint the series so it is computed once for both the peak aggregation and the join."""
    return checkpoint(
        history.select("ident", "iata_code", "snapshot_at", AIRCRAFT_COUNT_COLUMN)
    )
