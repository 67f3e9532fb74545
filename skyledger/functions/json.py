"""Strict JSON parsing."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_document(text: Column, schema: str) -> Column:
    """Parse ``text`` with ``schema``, returning null unless it is exactly one JSON value.

    ``from_json`` alone stops after the first value and can return partial results for truncated
    input. To detect both, the text is wrapped in an envelope ending with its checksum (``seal``).
    The parser reaches the checksum only if all brackets are closed and there is no trailing data.
    """
    checksum = F.xxhash64(text)
    envelope = F.concat(
        F.lit('{"items":['),
        text,
        F.lit('],"seal":'),
        checksum.cast("string"),
        F.lit("}"),
    )
    parsed = F.from_json(
        envelope, f"items array<{schema}>, seal bigint", _STRICT_JSON_OPTIONS
    )

    def extract_single_item(decoded: Column) -> Column:
        is_valid = (decoded["seal"] == checksum) & (F.array_size(decoded["items"]) == 1)
        return F.when(is_valid, F.get(decoded["items"], 0))

    return _evaluate_once(parsed, extract_single_item)


def parse_list_document(
    text: Column, schema_template: str, element_type: str, field: str | None = None
) -> Column:
    """Parse a JSON array, or an object with one in ``field``, tolerating mistyped elements.

    ``schema_template`` has a ``{}`` placeholder for ``element_type``. An element of another JSON
    type, such as an object quoted as a string, becomes null without affecting the others. Only
    documents that don't match the schema are reparsed, as variants, which keep their JSON types.
    """
    schema = schema_template.format(element_type)
    fallback = parse_document(text, schema_template.format("variant")).try_cast(schema)

    def apply_fallback(parsed: Column) -> Column:
        return F.when(
            (parsed[field] if field else parsed).isNotNull(), parsed
        ).otherwise(fallback)

    return _evaluate_once(parse_document(text, schema), apply_fallback)


def string_struct_type(*names: str) -> str:
    """Return the DDL type of a struct whose fields are all strings."""
    return f"struct<{','.join(f'{name}:string' for name in names)}>"


def _evaluate_once(parsed: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` with ``parsed`` bound to a lambda argument, so it is evaluated only once."""
    return F.get(F.transform(F.array(parsed), func), 0)
