"""JSON payload parsing with Spark's VARIANT type.

A payload is parsed once and its fields are then extracted from the binary representation. Unlike
`from_json`, this preserves the JSON type of each value and never returns partial results for a
truncated document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendloom.functions.parsing import TextFormat

_END_SENTINEL = "end of payload"


def _parse_json_payload(payload: str, opening_bracket: str, sql_type: str) -> Column:
    # The parser stops after the first value and would ignore trailing content. In the wrapping
    # array, the sentinel is the second element only if the payload is exactly one value.
    wrapped = f"""try_parse_json(concat('[', {payload}, ',"{_END_SENTINEL}"]'))"""
    return F.expr(rf"""transform(
            array(if({payload} RLIKE r'\A\s*\{opening_bracket}', {wrapped}, NULL)),
            pair -> if(try_variant_get(pair, '$[1]', 'STRING') = '{_END_SENTINEL}',
                       try_variant_get(pair, '$[0]', '{sql_type}'), NULL))[0]""")


def parse_json_object(payload: str) -> Column:
    """Parse the payload as a variant; null unless it is exactly one well-formed JSON object."""
    return _parse_json_payload(payload, "{", "VARIANT")


def parse_json_array(payload: str) -> Column:
    """Parse the payload as a variant array; null unless it is exactly one well-formed JSON array."""
    return _parse_json_payload(payload, "[", "ARRAY<VARIANT>")


def extract_field(
    document: str, path: str, field_type: TextFormat | str = "STRING"
) -> Column:
    """Extract a field, casting it to a SQL type or parsing it with a TextFormat; null on failure."""
    if isinstance(field_type, TextFormat):
        return field_type.read(f"try_variant_get({document}, '$.{path}', 'STRING')")
    return F.expr(f"try_variant_get({document}, '$.{path}', '{field_type}')")


def _json_type_sql(document: str, name: str) -> str:
    return f"schema_of_variant(try_variant_get({document}, '$.{name}'))"


def string_field(
    document: str, name: str, field_type: TextFormat | str = "STRING"
) -> Column:
    """Extract a field if it is a JSON string; otherwise null."""
    return F.when(
        F.expr(f"{_json_type_sql(document, name)} = 'STRING'"),
        extract_field(document, name, field_type),
    )


def integer_field(document: str, name: str) -> Column:
    """Extract a field if it is an unquoted 32-bit integer; otherwise null."""
    return F.when(
        F.expr(f"{_json_type_sql(document, name)} = 'BIGINT'"),
        extract_field(document, name, "INT"),
    )


def quantity_field(document: str, name: str) -> Column:
    """Extract a field if it is an unquoted number that fits `decimal(18, 4)`; otherwise null."""
    is_number = F.expr(f"{_json_type_sql(document, name)} NOT IN ('STRING', 'BOOLEAN')")
    quantity = extract_field(document, name, "DECIMAL(18, 4)")
    return F.when(
        is_number & (quantity == extract_field(document, name, "DECIMAL(38, 24)")),
        quantity,
    )


def content_digest(document: str, excluded_fields: Sequence[str]) -> Column:
    """Hash a JSON object, excluding the given top-level fields.

    A variant keeps keys sorted at every depth, so key order, whitespace and escapes have no effect.
    """
    fields = F.expr(f"try_cast({document} AS MAP<STRING, VARIANT>)")
    return F.sha2(
        F.to_json(F.map_filter(fields, lambda key, _: ~key.isin(*excluded_fields))), 256
    )
