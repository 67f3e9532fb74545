"""Parse chart specifications from the dashboard's data chat replies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.json import parse_document
from skyledger.functions.text import strip
from skyledger.sources.responses import repartition_for_parsing

# Chart types supported by the dashboard.
CHART_TYPES = ("bar", "line", "pie")

_OPENING_FENCE, _CLOSING_FENCE = "```json", "```"

# Variants preserve the JSON type, which distinguishes 7 from "7" and from true.
_CHART_SCHEMA = (
    "struct<chart:string,title:variant,x_label:variant,y_label:variant,"
    "data:array<struct<label:variant,value:variant>>>"
)


def _string_or_null(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def _number_or_null(value: Column) -> Column:
    is_numeric = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_numeric, value.try_cast("double"))


def chart_points(replies: DataFrame, max_points: int = 15) -> DataFrame:
    """Return the first ``max_points`` data points of each reply that contains a valid chart.

    The chart is parsed from the reply's first fenced JSON block, falling back to its full text.
    Any invalid point rejects the whole chart, even one beyond ``max_points``.
    """
    text = F.col("reply_text")
    fence_pos = F.instr(text, _OPENING_FENCE)
    after_fence = F.col("rest")
    fenced_json = F.when(
        after_fence.contains(_CLOSING_FENCE),
        F.substring_index(after_fence, _CLOSING_FENCE, 1),
    )
    parsed_specs = (
        repartition_for_parsing(replies.filter(text.contains("{")), "reply_id")
        .withColumn(
            "rest",
            F.when(fence_pos > 0, F.substr(text, fence_pos + len(_OPENING_FENCE))),
        )
        .select("reply_id", strip(F.coalesce(fenced_json, text)).alias("candidate"))
        .select(
            "reply_id", parse_document(F.col("candidate"), _CHART_SCHEMA).alias("spec")
        )
    )

    def parse_point(point: Column) -> Column:
        return F.struct(
            _string_or_null(point["label"]).alias("label"),
            _number_or_null(point["value"]).alias("value"),
        )

    charts = parsed_specs.select(
        "reply_id",
        F.col("spec.chart"),
        F.coalesce(_string_or_null(F.col("spec.title")), F.lit("")).alias("title"),
        _string_or_null(F.col("spec.x_label")).alias("x_label"),
        _string_or_null(F.col("spec.y_label")).alias("y_label"),
        F.transform("spec.data", parse_point).alias("points"),
    )
    is_valid = F.col("chart").isin(*CHART_TYPES) & F.forall(
        "points", lambda point: point["label"].isNotNull() & point["value"].isNotNull()
    )
    exploded_points = F.posexplode(F.when(is_valid, F.slice("points", 1, max_points)))
    return charts.select("*", exploded_points.alias("item_no", "point")).select(
        "reply_id", "item_no", "chart", "title", "x_label", "y_label", "point.*"
    )
