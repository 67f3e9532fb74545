"""Build the data briefing that grounds chat answers, using only the published extracts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import total
from skyledger.operators.joins import union_all
from skyledger.plans.export import read_extracts
from skyledger.reports.congestion import AIRCRAFT_COUNT_COLUMN
from skyledger.reports.distances import distance_stats, extreme_pairs
from skyledger.storage.lake import Lake
from skyledger.storage.scratch import checkpoint

# These extracts are included in full, so the text omits the summary sections that duplicate them.
_SOURCE_EXTRACTS = {
    "congestion": "congestion",
    "arrivals": "arrivals",
    "arrivals_daily": "daily",
}

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def briefing_figures(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Return one ``value`` per ``section``, ``item`` and ``arrival_date``, with run metadata."""
    airports = extracts["airports_my"]
    routes = extracts["arrival_origins"]
    distances = extracts["distances"]
    daily = extracts["arrivals_daily"]

    def sum_flights(international: bool) -> Column:
        return total(
            F.when(F.col("is_international") == international, F.col("flights"))
        )

    airport_counts = F.count("*").alias("total"), F.count_if(
        "has_scheduled_service"
    ).alias("scheduled")
    flight_totals = sum_flights(international=False).alias("domestic"), sum_flights(
        international=True
    ).alias("international")
    sections = [
        ("airports", _unpivot_figures(airports.agg(*airport_counts))),
        ("airports", airports.groupBy("airport_type").count()),
        ("congestion", extracts["congestion"].select("ident", AIRCRAFT_COUNT_COLUMN)),
        (
            "arrivals",
            extracts["arrivals"].groupBy("arrival_airport_icao").sum("arrivals_7d"),
        ),
        (
            "daily",
            daily.groupBy("arrival_airport_icao", "arrival_date").sum("arrivals"),
        ),
        ("distances", _unpivot_figures(distances.agg(F.count("*").alias("pairs")))),
        ("distances", _unpivot_figures(distance_stats(distances).drop("pairs"))),
        ("origins", _unpivot_figures(routes.agg(*flight_totals))),
        ("countries", routes.groupBy("origin_country").sum("flights")),
    ]
    metrics = union_all(_build_section(name, df) for name, df in sections)
    run_metadata = (
        extracts["meta"]
        .select(F.struct("generated_at_utc", "aircraft_source"))
        .scalar()
    )
    with_metadata = metrics.withColumn("stamp", run_metadata)
    return with_metadata.select("section", "item", "arrival_date", "value", "stamp.*")


def write_briefing(lake: Lake) -> DataFrame:
    """Publish the briefing text as titled CSV tables, and return its ``briefing_figures``."""
    extracts = read_extracts(lake)
    metrics = checkpoint(briefing_figures(extracts))
    summary = metrics.filter(~F.col("section").isin(*_SOURCE_EXTRACTS.values()))
    pairs = (
        extreme_pairs(extracts["distances"], farthest=farthest)
        for farthest in (False, True)
    )
    tables = {
        "run": extracts["meta"],
        "summary": summary.select("section", "item", "value"),
        "closest and farthest airports": union_all(pairs),
        **{name: extracts[name] for name in _SOURCE_EXTRACTS},
    }
    headers, line_dfs = [], []
    for table_index, (title, df) in enumerate(tables.items()):
        headers.append(
            f"{'\n' if table_index else ''}## {title}\n{','.join(df.columns)}"
        )
        csv_line = F.to_csv(F.struct("*"), _CSV_OPTIONS)
        line_dfs.append(
            df.select(F.lit(table_index).alias("table"), csv_line.alias("line"))
        )
    one_row = lake.spark.range(0, 1, numPartitions=1)
    with_headers = union_all(
        [one_row.select(F.posexplode(F.lit(headers)).alias("table", "head")), *line_dfs]
    )
    ordered = with_headers.orderBy("table", F.asc_nulls_first("line"))
    lake.briefing().replace(ordered.select(F.coalesce("head", "line").alias("value")))
    return metrics


def _unpivot_figures(metrics: DataFrame) -> DataFrame:
    """Unpivot a row of metrics into one ``item`` and ``value`` row per column."""
    numeric_metrics = metrics.select(
        [F.col(name).cast("double") for name in metrics.columns]
    )
    return numeric_metrics.unpivot([], metrics.columns, "item", "value")


def _build_section(name: str, df: DataFrame) -> DataFrame:
    """Build a briefing section, using the first column as ``item`` and the last as ``value``."""
    renamed = df.toDF("item", *df.columns[1:-1], "value")
    return renamed.withColumns(
        {"section": F.lit(name), "value": F.col("value").cast("double")}
    )
