"""The worldwide airport catalogue, downloaded as CSV. All fields are read as strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.operators.dedupe import least_per_key
from skyledger.schemas import CATALOG, conform_to_schema

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_HEADER_PATTERN = r'\A(id|"id")(,|\z)'


def parse_catalog_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV lines into catalogue rows with their ``line_no``, skipping headers and empty lines.

    Blank or missing fields become ``''``; extra fields are dropped.
    """
    line = F.col("line")
    data_lines = lines.filter((line != "") & ~line.rlike(_HEADER_PATTERN))
    fields = F.from_csv(line, CATALOG.simpleString(), _CSV_OPTIONS)
    return data_lines.select("line_no", F.inline(F.array(fields))).fillna("")


def deduplicate_by_ident(entries: DataFrame) -> DataFrame:
    """Deduplicate parsed lines by ``ident``, keeping the row with the lowest ``line_no``."""
    return least_per_key(entries, ["ident"], ["line_no"])


def read_text_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files, such as the catalogue or the sample, into an all-string ``schema``.

    Columns are matched by header, so the publisher may add or reorder them. Blanks become ``''``.
    """
    raw_df = spark.read.options(**_CSV_OPTIONS).csv(path, header=True, multiLine=True)
    return conform_to_schema(raw_df, schema).fillna("")


def catalog_changes(current_catalog: DataFrame, new_catalog: DataFrame) -> DataFrame:
    """Return the entries added, dropped or changed in ``new_catalog``, with the changed columns.

    Both inputs must be unique by ``ident``. Name and country come from the new entry, if any.
    """
    old_df, new_df = (
        df.select("ident", F.struct(CATALOG.names).alias(side))
        for side, df in (("old", current_catalog), ("new", new_catalog))
    )
    column_diffs = [
        F.expr(f"if(old.{c} != new.{c}, '{c}', NULL)") for c in CATALOG.names
    ]
    change_type = F.expr(
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'dropped' END"
    )
    entry = F.coalesce("new", "old")
    diff_df = old_df.join(new_df, "ident", "full").select(
        "ident",
        entry["name"].alias("name"),
        entry["iso_country"].alias("iso_country"),
        F.coalesce(change_type, F.lit("changed")).alias("change"),
        F.concat_ws(",", *column_diffs).alias("changed_columns"),
    )
    return diff_df.filter("change != 'changed' OR changed_columns != ''")
