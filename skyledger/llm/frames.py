"""DataFrame helpers shared by the text operators. None of them runs Python on executors."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import join_sparse

# Words delimited by ASCII whitespace and by non-alphanumeric ASCII characters, respectively.
SPACED_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BARE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

ROW_KEY = ["key_id", "key_text"]

_SMALL_TABLE_BYTES = 64 << 20


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def has_word(text: Column | str) -> Column:
    """Check whether the text contains any character other than ASCII whitespace."""
    return F.regexp_like(text, F.lit(r"\S"))


def find_all(text: Column, pattern: Column | str) -> Column:
    """Extract all leftmost, non-overlapping matches of a regular expression."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, overwriting columns of the same name.

    The struct is evaluated once per row: predicate pushdown can't inline it into a later filter.
    """
    fields = F.inline(F.array(struct_col))
    other_columns = df.drop(*df.select(fields).columns).columns
    return df.select(*map(quoted, other_columns), fields)


def quoted(name: str) -> str:
    """Quote a column name so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def row_key() -> list[Column]:
    """Build the non-null ``ROW_KEY`` columns, which are equal for rows with the same id and text.

    The keys sort by id, with null ids last.
    """
    doc_id = F.col("doc_id").cast("long")
    return [
        F.coalesce(doc_id, F.lit(2**63 - 1)).alias("key_id"),
        F.xxhash64(doc_id.isNull(), text_or_empty()).alias("key_text"),
    ]


def join_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Join documents to findings on ``ROW_KEY``, nesting each document in a ``doc`` struct.

    Even if the findings are too large to broadcast, most unmatched documents are not shuffled.
    """
    keyed_df = docs.select(F.struct("*").alias("doc"), *row_key())
    return join_sparse(keyed_df, findings, ROW_KEY, how)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table with few input files across all cores; return others unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    if (
        estimated_bytes <= _SMALL_TABLE_BYTES
        and 0 < 2 * len(df.inputFiles()) <= parallelism
    ):
        return df.repartition(parallelism)
    return df
