"""Strict JSON parsing on top of Spark's variant type.

Spark's parsers are permissive: they ignore text after the first value and coerce between JSON
types. These functions do neither, so truncated responses and type mismatches are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    expr,
    from_json,
    get,
    lit,
    octet_length,
    raise_error,
    replace,
    schema_of_variant,
    substring_index,
    transform,
    try_element_at,
    try_variant_get,
    when,
    xxhash64,
)

# A variant is limited to 128 MiB and may be up to eight times the size of its source text.
_MAX_SAFE_BYTES = 16 << 20
# Allowing NaN also makes the parser accept these tokens. Escaping one letter has no effect inside
# a string, but is a syntax error outside one.
_INFINITIES = {"Infinity": r"In\u0066inity", "INF": r"I\u004eF"}


def parse_strict(text: Column, allow_nan: bool = False) -> Column:
    """Parse text into a variant, returning null unless it is exactly one JSON value.

    The text is parsed as the first element of ``[text, checksum]``. Any trailing content either
    invalidates that array or displaces the checksum. Valid JSON that is too large for a variant
    raises an error, so that it is not mistaken for a malformed response.
    """
    checksum = xxhash64(text)
    wrapped = concat(lit("["), text, lit(","), checksum.cast("string"), lit("]"))
    if allow_nan:
        for token, escaped in _INFINITIES.items():
            wrapped = replace(wrapped, lit(token), lit(escaped))
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": str(allow_nan).lower(),
        "maxStringLen": str(2**31 - 1),
    }
    is_large = octet_length(text) > _MAX_SAFE_BYTES
    is_valid = get(from_json(wrapped, "array<string>", options), 1) == checksum.cast(
        "string"
    )
    size_error = raise_error(
        lit("a JSON text is too large to read: the limit is 128 MiB")
    )

    def unwrap(pair: Column) -> Column:
        checksum_matches = try_variant_get(pair, "$[1]", "bigint") == checksum
        value = when(checksum_matches, try_variant_get(pair, "$[0]", "variant"))
        return value.when(is_large, when(is_valid, size_error))

    # The single-element transform binds the parsed value to a variable, so it is parsed only once.
    return transform(array(from_json(wrapped, "variant", options)), unwrap)[0]


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant, or null if the value is missing.

    The type is ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``.
    """
    type_names = expr(
        "map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null', 'ARRAY', 'array',"
        " 'OBJECT', 'object', 'BIGINT', 'number', 'DECIMAL', 'number', 'DOUBLE', 'number')"
    )
    spark_type = substring_index(
        substring_index(schema_of_variant(value), "<", 1), "(", 1
    )
    return try_element_at(type_names, spark_type)


def variant_at(value: Column, path: str) -> Column:
    """Return the variant at ``path``, or SQL null if missing. A JSON null counts as a value."""
    return try_variant_get(value, path, "variant")


def string_at(value: Column, path: str = "$") -> Column:
    """Return the JSON string at ``path``, or null if missing or of another type."""
    is_string = schema_of_variant(variant_at(value, path)) == "STRING"
    return when(is_string, try_variant_get(value, path, "string"))


def number_at(value: Column, path: str = "$") -> Column:
    """Return the JSON number at ``path``, or null if missing or of another type."""
    is_number = json_type(variant_at(value, path)) == "number"
    return when(is_number, try_variant_get(value, path, "double"))


def array_at(value: Column, path: str = "$") -> Column:
    """Return the elements of the JSON array at ``path``, or null if missing or of another type."""
    return try_variant_get(value, path, "array<variant>")


def object_at(value: Column, path: str = "$") -> Column:
    """Return the JSON object at ``path`` as a map, or null if missing or of another type."""
    return try_variant_get(value, path, "map<string, variant>")
