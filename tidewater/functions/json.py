"""JSON text helpers on columns."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column) -> Column:
    """True when the text is one complete JSON object and nothing else, false otherwise
    (null, empty, truncated, single-quoted, arrays and scalars included).  Keys may repeat."""
    # a parser stops after the first value; as the first of two items it must end where it
    # should, and a text can't contain its own digest to pretend so
    end = F.sha2(text.cast("binary"), 256)
    items = F.from_json(F.concat(F.lit("["), text, F.lit(',{"end":"'), end, F.lit('"}]')), "array<struct<end:string>>", _STRICT)
    whole = (F.size(items) == 2) & F.get(items, F.lit(0)).isNotNull() & (F.get(items, F.lit(1))["end"] == end)
    return F.coalesce(whole, F.lit(False))


def string_in(value: Column) -> Column:
    """The text of a JSON value (a variant) if it is a string, else null."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def json_string(text: Column, field: str) -> Column:
    """Top-level ``field`` of a JSON object if it is a string, else null; the last one if it repeats."""
    return string_in(typed_fields(text, f"`{field}` variant")[field])


def json_field_text(text: Column, field: str) -> Column:
    """Top-level ``field`` of a JSON object as text: numbers as written, strings
    without quotes, nested values as JSON; null when missing or the text is not a
    complete JSON object."""
    return F.when(is_json_object(text), F.get_json_object(text, f"$.{field}"))


def typed_fields(text: Column, schema: str) -> Column:
    """Struct of the object's fields typed by ``schema`` (a DDL string).

    A field whose JSON value does not fit its type is null on its own; the other
    fields keep their values.  Null when the text is not a complete JSON object.
    """
    return F.from_json(F.when(is_json_object(text), text), schema, _STRICT)
