"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÉCOLE İstanbul K ΟΔΟΣ ǅ ß 𝔸😀 日本語 é",
    "no break em\x1cseparator\x85next line \x00 nul",
    "\n\nlines\r\n\r\nlines\n \nlines\n",
    "a▁b  ▁ <s> </s> <|endoftext|> it's 3.14",
    "x" * 5_000,
]


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER_ASCII)


def whitespace_tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalized_tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def prose(seed, num_words: int) -> str:
    """Generate synthetic words mixed with English stop words. Different seeds share no passage."""
    rng = random.Random(seed)

    def generate_word() -> str:
        synthetic_word = "".join(
            rng.choices("ba ke li mo nu ra sé ti vo za".split(), k=4)
        )
        return rng.choice(["the", "of", "and", *[synthetic_word] * 7])

    return " ".join(generate_word() for _ in range(num_words))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(2)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return the edge-case texts as rows, plus a very long text, a duplicate row and a null ID."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, prose("long", 60_000), prose("twice", 30)], start=1000
        )
    )
    return [*rows, rows[-1], (None, prose("nameless", 30))]


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with operators' internal columns, and one that needs quoting."""
    conflicting_names = ("doc", "key_id", "count", "c0", "odd.name", *names)
    return docs.withColumns({name: F.lit("extra") for name in conflicting_names})
