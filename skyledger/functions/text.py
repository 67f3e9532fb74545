"""String cleaning and display formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace characters; the highest code point is U+3000.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Exactly four uppercase ASCII letters or digits. Unlike ``$``, ``\z`` rejects a trailing newline.
ICAO_CODE = r"\A[A-Z0-9]{4}\z"


def sql_string(text: str) -> str:
    """Escape and quote a Python string as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def strip(text: Column) -> Column:
    """Trim all leading and trailing whitespace, including tabs and line breaks."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def blank_to_null(text: Column) -> Column:
    """Trim surrounding spaces (U+0020 only) and return null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def code_or_default(code: Column, fallback: Column) -> Column:
    """Return the code, or ``fallback`` if it is null or empty."""
    return F.when(code != "", code).otherwise(fallback)


def is_icao_code(text: Column) -> Column:
    """Return true for a well-formed ICAO airport code."""
    return text.rlike(ICAO_CODE)


def type_label(airport_type: Column) -> Column:
    """Format an airport type for display, such as ``large_airport`` to ``Large Airport``."""
    return F.initcap(F.translate(airport_type, "_", " "))


def with_qualifier(name: Column, qualifier: Column) -> Column:
    """Append a qualifier in parentheses to a name, such as ``Narita (JP)``."""
    return F.concat(name, F.lit(" ("), qualifier, F.lit(")"))
