"""Export the marts as CSV extracts for the dashboards, and read them back."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.concurrency import run_concurrently
from skyledger.functions.numbers import to_tenths, total
from skyledger.models.warehouse import Warehouse
from skyledger.operators.joins import union_all
from skyledger.reports.congestion import AIRCRAFT_COUNT_COLUMN
from skyledger.reports.headlines import run_metadata
from skyledger.schemas import EXTRACTS
from skyledger.storage.lake import Lake

_DESTINATION_KEY = ("arrival_airport_icao", "airport_name", "iata_code")
_ROUTE_KEY = ("arrival_airport_icao", "origin_ident", "arrival_airport_name")

# Each extract's source warehouse table, then its sort columns; a "-" prefix means descending.
_EXTRACT_SOURCES = {
    "airports_my": ("home_airports", "ident"),
    "distances": ("labelled_distances", "airport_a", "airport_b"),
    "congestion": ("congestion_now", f"-{AIRCRAFT_COUNT_COLUMN}", "ident"),
    "congestion_history": (
        "congestion_history",
        "snapshot_at",
        f"-{AIRCRAFT_COUNT_COLUMN}",
        "ident",
    ),
    "arrivals": ("arrivals_7d", "-arrivals_7d", *_DESTINATION_KEY),
    "arrivals_daily": (
        "arrivals_daily",
        "arrival_date",
        "-arrivals",
        *_DESTINATION_KEY,
    ),
    "arrival_origins": ("route_totals", "-flights", *_ROUTE_KEY),
}


def build_extract(warehouse: Warehouse, name: str) -> DataFrame:
    """Build an extract sorted for presentation, with tie-breakers for a deterministic order."""
    if name == "meta":
        as_of = warehouse.settings.as_of
        return run_metadata(warehouse.raw["live_states"], warehouse.arrivals_7d, as_of)
    source_table, *sort_keys = _EXTRACT_SOURCES[name]
    sort_exprs = [
        F.desc(key[1:]) if key[0] == "-" else F.asc_nulls_last(key) for key in sort_keys
    ]
    return getattr(warehouse, source_table).orderBy(sort_exprs)


def export_extracts(warehouse: Warehouse, lake: Lake) -> None:
    """Overwrite all extracts. Large ones span several part files, named in sort order."""

    def export_extract(name: str) -> None:
        lake.extract(name).replace(build_extract(warehouse, name))

    run_concurrently(lake.spark, (partial(export_extract, name) for name in EXTRACTS))


def read_extracts(lake: Lake) -> dict[str, DataFrame]:
    """Read the current extracts, keyed by name, preserving the written types and values."""
    return {name: lake.extract(name).read() for name in EXTRACTS}


def extract_totals(lake: Lake) -> DataFrame:
    """Compute each extract's row count and control total from the exported files."""
    control_columns: dict[str, Column | str] = {
        "airports_my": F.length("name"),
        "distances": to_tenths(F.col("distance_km")),
        "congestion": AIRCRAFT_COUNT_COLUMN,
        "congestion_history": AIRCRAFT_COUNT_COLUMN,
        "arrivals": "arrivals_7d",
        "arrivals_daily": "arrivals",
        "arrival_origins": "flights",
        "meta": F.lit(0),
    }
    return union_all(
        df.agg(
            F.lit(name).alias("extract_name"),
            F.count("*").alias("row_count"),
            total(control_columns[name]).alias("control_total"),
        )
        for name, df in read_extracts(lake).items()
    )
