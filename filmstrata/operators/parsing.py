"""Parse a JSON string column into a declared schema, coercing mismatched types."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DoubleType, StructType

from filmstrata.functions.json_text import (
    STRICT_JSON_OPTIONS,
    apply_types,
    is_json_object,
    parse_untyped,
    build_hash_sentinel,
)
from filmstrata.schemas import LONG, TEXT, extend, struct_of


def with_parsed_json(df: DataFrame, json_col: str, schema: StructType) -> DataFrame:
    """Add the fields of ``schema`` as columns, all null unless ``json_col`` is one JSON object.

    Quoted numbers are accepted, and a value that cannot be cast nulls only its own field.
    Most documents match the schema and are parsed once by Spark's typed parser. The rest are
    reparsed as strings and cast field by field. Also supports streaming DataFrames.
    """
    text = col(json_col)
    matches_schema = col("_fits")
    parse_result = col("_attempt")
    typed_record = get(parse_result["parts"], 1)
    # The typed parser silently overflows numbers like 1e999 to infinity.
    magnitudes = array(lit(0.0), *map(F.abs, _iter_double_fields(typed_record, schema)))
    is_valid = _is_single_json_object(parse_result, text) & (
        array_max(magnitudes) < float("inf")
    )

    def extract_field(name: str) -> Column:
        coerced = apply_types(col("_untyped")[name], schema[name].dataType)
        return when(matches_schema, typed_record[name]).otherwise(coerced).alias(name)

    return (
        df.withColumn("_attempt", _parse_with_sentinels(text, schema))
        .withColumn("_fits", is_valid.eqNullSafe(True))
        .withColumn(
            "_untyped",
            when(~matches_schema & is_json_object(text), parse_untyped(text, schema)),
        )
        .select(*df.columns, *map(extract_field, schema.names))
    )


def _parse_with_sentinels(text: Column, schema: StructType) -> Column:
    """Parse ``text`` between two sentinels into ``parts``; corrupt records go to ``objection``."""
    parts = concat_ws(",", build_hash_sentinel(text), text, build_hash_sentinel(text))
    return from_json(
        concat(lit('{"parts":['), parts, lit("]}")),
        struct_of(parts=ArrayType(extend(schema, _seal=LONG)), objection=TEXT),
        STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "objection"},
    )


def _is_single_json_object(parse_result: Column, text: Column) -> Column:
    sentinels = parse_result["parts"]["_seal"]
    hashes_match = (get(sentinels, 0) == xxhash64(text)) & (
        get(sentinels, 2) == get(sentinels, 0)
    )
    return (
        parse_result["objection"].isNull() & (array_size(sentinels) == 3) & hashes_match
    )


def _iter_double_fields(parsed: Column, schema: StructType) -> Iterator[Column]:
    for field in schema:
        if isinstance(field.dataType, DoubleType):
            yield parsed[field.name]
        elif isinstance(field.dataType, StructType):
            yield from _iter_double_fields(parsed[field.name], field.dataType)
