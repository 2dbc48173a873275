"""Strict reading of JSON message payloads through Spark's VARIANT type.

A payload is parsed once with ``try_parse_json``; field types and values are
then read from the variant.  Everything stays inside the JVM.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_WHITESPACE = "[ \t\r\n]*"
# Drawn when the job starts, so that no sender can write it.
END_OF_PAYLOAD = secrets.token_hex(16)


def payload_text(value: Column) -> Column:
    """Message bytes as text, each invalid UTF-8 sequence replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def is_utf8(value: Column) -> Column:
    return F.is_valid_utf8(value.cast("string"))


def parse_with_end(text: Column) -> Column:
    """The variant array of the JSON values in ``text`` and a closing word.

    ``try_parse_json`` rejects single quotes, NaN/Infinity literals, a byte
    order mark and truncation, but stops after the first value.  The text is
    therefore parsed as the first element of an array that ends in a word:
    anything after the value, a closing bracket included, moves or hides it.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_OF_PAYLOAD}"]')))


def single_value(parsed: Column, as_type: str = "variant") -> Column:
    """The value of a text given to :func:`parse_with_end`, if it holds exactly one strict JSON value.

    Pass a column, not the parse itself: the condition reads it three times.
    With another type it is also NULL for a value that does not fit.
    """
    ends = F.try_variant_get(parsed, "$[1]", "string") == END_OF_PAYLOAD
    return F.when(
        ends & F.try_variant_get(parsed, "$[2]", "variant").isNull(), F.try_variant_get(parsed, "$[0]", as_type)
    )


def is_object_text(text: Column) -> Column:
    """For valid JSON text: whether the value is an object."""
    return text.rlike("^" + JSON_WHITESPACE + r"\{")


def field(v: Column, name: str) -> Column:
    """The variant at top-level key ``name`` (SQL NULL when the key is absent)."""
    return F.try_variant_get(v, f"$.{name}", "variant")


# Leading word of ``schema_of_variant``, whose first three letters tell it, mapped to the JSON type it denotes.
_JSON_TYPES = {
    "STRING": "string",
    "TINYINT": "number",
    "SMALLINT": "number",
    "INT": "number",
    "BIGINT": "number",
    "FLOAT": "number",
    "DOUBLE": "number",
    "DECIMAL": "number",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}


def json_type(fv: Column) -> Column:
    """JSON type name of a variant: string, number, boolean, null, object, array."""
    lookup = F.create_map(*[F.lit(x) for word, kind in _JSON_TYPES.items() for x in (word[:3], kind)])
    return F.element_at(lookup, F.substring(F.schema_of_variant(fv), 1, 3))


def scalar_text(fv: Column) -> Column:
    """A scalar variant as text: strings as sent, numbers as their JSON text."""
    return F.try_variant_get(fv, "$", "string")


def field_text(v: Column, name: str) -> Column:
    """The scalar at top-level key ``name`` as :func:`scalar_text`."""
    return F.try_variant_get(v, f"$.{name}", "string")


def object_map(v: Column) -> Column:
    """The top-level object as map<string, variant> (last value of a repeated key)."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def extras_map(v: Column, known: tuple[str, ...]) -> Column:
    """Top-level keys other than ``known``, each mapped to its value as JSON text."""
    m = object_map(v)
    kept = F.map_filter(m, lambda k, _: ~k.isin(*known))
    return F.coalesce(
        F.transform_values(kept, lambda _, x: F.to_json(x)),
        F.create_map().cast("map<string,string>"),
    )
