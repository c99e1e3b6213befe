"""Strict JSON parsing.

Spark's parser is lenient: it ignores content after the first value and coerces any value to text for STRING fields.
For strict validation, the input is wrapped in a JSON envelope that exposes trailing content, and fields that need
type checking are declared as VARIANT and read with `json_string` or `json_integer`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwake.functions.arrays import evaluate_once, has_no_nulls

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}


def with_json_object(
    df: DataFrame, input_col: str, schema: str, output_col: str
) -> DataFrame:
    """Parse `input_col` into the struct `output_col` and add `is_json_object` (the input is exactly one JSON object).

    The struct is null unless the input is a single complete object whose fields match `schema`.
    """
    # Append the input's hash as a sentinel. It is the second array element only if the input is exactly one value.
    sentinel = F.xxhash64(input_col)
    wrapped_json = F.concat(
        F.lit('{"items":['), input_col, F.lit(',{"__seal":'), sentinel, F.lit("}]}")
    )

    def parse(fields: str) -> Column:
        return F.from_json(
            wrapped_json, f"items ARRAY<STRUCT<{fields}>>, flaw STRING", _OPTIONS
        )

    def is_single_object(envelope: Column) -> Column:
        return F.get(envelope["items"], 0).isNotNull() & F.get(envelope["items"], 1)[
            "__seal"
        ].eqNullSafe(sentinel)

    envelope = F.col("_frame")
    matches_schema = envelope["flaw"].isNull()
    # Reparse only failed rows, without the schema's fields, to distinguish syntax errors from type mismatches.
    well_formed = evaluate_once(
        parse("__seal BIGINT"), lambda x: x["flaw"].isNull() & is_single_object(x)
    )
    # The generator blocks predicate pushdown, which would duplicate the parse expression in filter conditions.
    parsed = df.withColumn(
        "_frame", F.explode(F.array(parse(f"{schema}, __seal BIGINT")))
    )
    return parsed.withColumns(
        {
            "is_json_object": F.when(
                matches_schema, is_single_object(envelope)
            ).otherwise(well_formed),
            output_col: F.when(
                matches_schema & is_single_object(envelope), F.get(envelope["items"], 0)
            ),
        }
    ).drop("_frame")


def get_json_variant(value: Column, path: str) -> Column:
    """Return the VARIANT at a path such as `$[0].name`, or null if the path does not exist."""
    return F.try_variant_get(value, path, "variant")


def json_string(value: Column) -> Column:
    """Cast a VARIANT to STRING if it is a JSON string; otherwise return null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_integer(value: Column) -> Column:
    """Cast a VARIANT to BIGINT if it is an unquoted integer within range; otherwise return null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_integer_array(value: Column) -> Column:
    """Cast a VARIANT to ARRAY<BIGINT> if it is an empty or all-integer array; otherwise return null."""
    # The inferred array type does not reveal null elements, so check for them separately.
    typed = F.when(
        F.schema_of_variant(value).isin("ARRAY<BIGINT>", "ARRAY<VOID>"),
        value.try_cast("array<bigint>"),
    )
    return evaluate_once(
        typed, lambda integers: F.when(has_no_nulls(integers), integers)
    )
