"""Strict JSON parsing and typed access to the top-level fields of an object.

Documents are parsed as variants, which distinguish ``7``, ``7.0`` and ``"7"``, as well as null
fields from missing ones. JSON with duplicate keys fails to parse.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    create_map,
    lit,
    lpad,
    ltrim,
    map_concat,
    map_entries,
    map_filter,
    overlay,
    regexp_extract_all,
    schema_of_variant,
    substr,
    to_variant_object,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tickloom.functions.numbers import parse_integer

_JSON_WHITESPACE = " \t\r\n"
# Matches a string literal (with its trailing colon if it is a key) or the text between strings.
_TOKEN_PATTERN = r'''(?s)"(?:[^"\\]++|\\.)*+"(?:\s*+:)?|[^"]++|"'''
_POSITION_DIGITS = 10


def parse_with_checksum(text: Column) -> Column:
    """Parse ``text`` wrapped in the JSON array ``[text, checksum]``.

    Spark's parser stops after one value and ignores trailing content, so it accepts concatenated
    payloads. Inside an array, trailing content either causes a syntax error or displaces the
    checksum, which :func:`validated_document` detects.
    """
    return try_parse_json(concat(lit("["), text, lit(","), _checksum(text), lit("]")))


def validated_document(parsed: Column, text: Column) -> Column:
    """Return the :func:`parse_with_checksum` result if ``text`` is one JSON value, else null."""
    return when(try_variant_get(parsed, "$[1]", "string") == _checksum(text), parsed)


def add_key_prefixes(text: Column) -> Column:
    """Make keys unique by prefixing their token position, without affecting JSON validity."""

    def prefix_if_key(token: Column, position: Column) -> Column:
        prefix = lpad(position.cast("string"), _POSITION_DIGITS, "0")
        is_key = token.startswith('"') & token.endswith(":")
        return when(is_key, overlay(token, prefix, 2, 0)).otherwise(token)

    return array_join(
        transform(regexp_extract_all(text, lit(_TOKEN_PATTERN), 0), prefix_if_key), ""
    )


def strip_key_prefixes(doc: Column) -> Column:
    """Undo :func:`add_key_prefixes` on top-level keys, keeping the last value of any duplicate."""
    entries = map_entries(try_variant_get(doc, "$[0]", "map<string, variant>"))

    def upsert_entry(acc: Column, entry: Column) -> Column:
        name = substr(entry["key"], lit(_POSITION_DIGITS + 1))
        other_fields = map_filter(acc, lambda key, _: key != name)
        return map_concat(other_fields, create_map(name, entry["value"]))

    fields = aggregate(entries, create_map().cast("map<string, variant>"), upsert_entry)
    return when(doc.isNotNull(), to_variant_object(array(fields)))


def _checksum(text: Column) -> Column:
    return xxhash64(text).cast("string")


def starts_with_object(text: Column) -> Column:
    """Return whether the first non-whitespace character opens a JSON object."""
    return ltrim(text, lit(_JSON_WHITESPACE)).startswith("{")


def has_field(doc: Column, name: str) -> Column:
    """Return whether the field exists, even if its value is null."""
    return _get_field(doc, name, "variant").isNotNull()


def field_equals(doc: Column, name: str, expected: str) -> Column:
    """Compare the field to the string ``expected`` using null-safe equality.

    ``expected`` must not look like another JSON type, such as ``true`` or ``7``.
    """
    return _get_field(doc, name, "string").eqNullSafe(expected)


def get_string_field(doc: Column, name: str) -> Column:
    """Return the field if it is a JSON string, else null."""
    return when(_get_field_type(doc, name) == "STRING", _get_field(doc, name, "string"))


def get_integer_field(doc: Column, name: str) -> Column:
    """Return the field if it is a 64-bit integer with no fraction or exponent, else null."""
    return when(_get_field_type(doc, name) == "BIGINT", _get_field(doc, name, "long"))


def get_number_field(doc: Column, name: str) -> Column:
    """Return the field as a double if it is an unquoted number, else null."""
    return as_number(_get_field(doc, name, "variant"))


def get_array_field(doc: Column, name: str) -> Column:
    """Return the field as an array of variants if it is a JSON array, else null."""
    return _get_field(doc, name, "array<variant>")


def as_number(item: Column) -> Column:
    """Return a variant as a double if it is an unquoted number, else null."""
    is_number = ~schema_of_variant(item).isin("STRING", "BOOLEAN")
    return when(is_number, try_variant_get(item, "$", "double"))


def as_array(item: Column) -> Column:
    """Return the elements of a variant if it is an array, else null."""
    return try_variant_get(item, "$", "array<variant>")


def get_long_field_lenient(doc: Column, name: str, default: int = 0) -> Column:
    """Coerce the field to a 64-bit integer using a stream consumer's lenient rules.

    Quoted integers are accepted, and non-integer numbers are truncated toward zero. A missing or
    null field returns ``default``. Any other value, or a null document, returns null.
    """
    field_type = coalesce(_get_field_type(doc, name), lit("VOID"))
    value = (
        when(field_type == "BIGINT", _get_field(doc, name, "long"))
        .when(field_type == "VOID", lit(default).cast("long"))
        .when(field_type == "STRING", parse_integer(_get_field(doc, name, "string")))
        # Casting would clamp the double 2 ** 63 to the maximum long value.
        .when(
            (field_type == "DOUBLE") & (_get_field(doc, name, "double") >= 2.0**63),
            None,
        )
        .when(field_type != "BOOLEAN", _get_field(doc, name, "long"))
    )
    return when(doc.isNotNull(), value)


def _get_field(doc: Column, name: str, target_type: str) -> Column:
    return try_variant_get(doc, f'$[0]["{name}"]', target_type)


def _get_field_type(doc: Column, name: str) -> Column:
    return schema_of_variant(_get_field(doc, name, "variant"))
