"""Parse JSON string columns with strict syntax checks and lenient per-field casting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    lit,
    map_entries,
    replace,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from filmstrata.functions.casting import try_cast_text

# Spark's parser allows these two non-standard JSON extensions by default.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def build_hash_sentinel(text: Column) -> Column:
    """Build a JSON sentinel whose ``_seal`` is the hash of ``text``, so input cannot spoof it."""
    return concat(lit('{"_seal":'), xxhash64(text).cast("string"), lit("}"))


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one well-formed JSON object; false for null.

    Spark stops parsing after the first value and ignores trailing content. To detect it, the text
    is wrapped in an array with a hash sentinel, which is the second and last element only if the
    text is a single complete value.
    """
    wrapped = concat(lit("["), text, lit(","), build_hash_sentinel(text), lit("]"))
    hashes = from_json(wrapped, "array<struct<_seal: bigint>>", STRICT_JSON_OPTIONS)[
        "_seal"
    ]
    is_single_value = F.slice(hashes, 2, 2) == array(xxhash64(text))
    return coalesce(text.rlike(r"^\s*\{") & is_single_value, lit(False))


def is_filled_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one well-formed JSON object with at least one key."""
    return text.rlike(r'^\s*\{\s*"') & is_json_object(text)


def top_level_fields(text: Column, *names: str) -> Column:
    """Extract the named fields into a struct, decoding strings and leaving other values as JSON."""
    return from_json(
        text,
        StructType([StructField(n, StringType()) for n in names]),
        STRICT_JSON_OPTIONS,
    )


def remove_line_breaks(text: Column) -> Column:
    """Replace line breaks with spaces; in well-formed JSON they only occur between tokens."""
    return replace(replace(text, lit("\n"), lit(" ")), lit("\r"), lit(" "))


def parse_untyped(text: Column, schema: StructType) -> Column:
    """Parse the structs declared in ``schema``, leaving all scalars and arrays as strings.

    Select the result as a named column and pass it to :func:`apply_types`. This parses the text
    only once, and a type mismatch nulls only the affected field instead of the whole record.
    """
    return from_json(text, _untyped(schema), STRICT_JSON_OPTIONS)


def apply_types(untyped: Column, dtype: DataType) -> Column:
    """Cast the output of :func:`parse_untyped` to ``dtype``, field by field."""
    if isinstance(dtype, StructType):
        fields = [apply_types(untyped[f.name], f.dataType).alias(f.name) for f in dtype]
        return when(untyped.isNotNull(), struct(*fields))
    if isinstance(dtype, ArrayType):
        array_json = when(untyped.startswith("["), untyped)
        elements = from_json(array_json, ArrayType(StringType()), STRICT_JSON_OPTIONS)
        return transform(
            elements, lambda element: _parse_array_element(element, dtype.elementType)
        )
    return try_cast_text(untyped, dtype)


def _parse_array_element(text: Column, dtype: DataType) -> Column:
    """Parse one array element separately so that a type mismatch does not affect the others."""
    if isinstance(dtype, StructType):
        parsed = when(text.startswith("{"), parse_untyped(text, dtype))
        return transform(array(parsed), lambda element: apply_types(element, dtype))[0]
    return apply_types(text, dtype)


def _untyped(dtype: DataType) -> DataType:
    if isinstance(dtype, StructType):
        return StructType([StructField(f.name, _untyped(f.dataType)) for f in dtype])
    return StringType()


def member_types(text: Column, parent: str) -> Column:
    """Return ``name, position, type`` for each member of ``parent``, including duplicate keys.

    Parsing values as strings would make ``"12"`` and ``12`` indistinguishable, so a space is first
    inserted after every quote. A leading space then identifies a JSON string.
    """
    marked = replace(text, lit('"'), lit('" '))
    members = from_json(
        marked, f"` {parent}` map<string, string>", STRICT_JSON_OPTIONS
    )[f" {parent}"]

    def describe_member(member: Column, position: Column) -> Column:
        name = replace(substr(member["key"], lit(2)), lit('" '), lit('"'))
        json_type = _infer_json_type(member["value"])
        return struct(
            name.alias("name"), position.alias("position"), json_type.alias("type")
        )

    return transform(map_entries(members), describe_member)


def _infer_json_type(value: Column) -> Column:
    first_char = substring(value, 1, 1)
    return (
        when(first_char.isNull(), "null")
        .when(first_char == " ", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
