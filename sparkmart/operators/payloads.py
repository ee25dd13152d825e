"""Validate JSON arrays of records and explode them into rows.

Objects with duplicate keys are accepted only with ``session.DUPLICATE_JSON_KEY_SETTINGS``, which the jobs apply.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    posexplode,
    posexplode_outer,
    regexp_replace,
    try_parse_json,
)
from pyspark.sql.types import BooleanType, DataType, LongType, StringType, StructType

from sparkmart.functions.columns import quoted
from sparkmart.functions.variants import variant_as_type
from sparkmart.operators.schemas import SEPARATOR, leaf_fields

_DECLARABLE_KINDS = {
    StringType(): "string",
    LongType(): "integer",
    BooleanType(): "boolean",
}


def inspect_json_lists(df: DataFrame, json_col: str) -> DataFrame:
    """Add ``well_formed`` and ``records`` (the array length if the JSON is an array of objects, otherwise null).

    ``try_parse_json`` stops after the first value, so it accepts ``[] junk``. To detect trailing content,
    the text is wrapped in an array with its own hash appended as a sentinel. The sentinel is parsed as
    the second element only if the text was exactly one value.
    """
    sentinel = f"xxhash64({quoted(json_col)})"
    # Only an object can be cast to a struct; any other element becomes null.
    objects_expr = "try_variant_get(_sealed, '$[0]', 'array<struct<unused: boolean>>')"
    record_count_expr = "bigint(if(well_formed and forall(_objects, object -> object is not null), size(_objects), null))"
    return (
        df.selectExpr(
            "*",
            f"try_parse_json(concat('[', {quoted(json_col)}, ',', {sentinel}, ']')) as _sealed",
        )
        .selectExpr(
            "*",
            f"try_variant_get(_sealed, '$[1]', 'bigint') <=> {sentinel} as well_formed",
            f"{objects_expr} _objects",
        )
        .selectExpr("*", f"{record_count_expr} as records")
        .drop("_sealed", "_objects")
    )


def quote_long_numbers(json_col: str) -> Column:
    """Quote the numbers in well-formed JSON that would lose precision in Spark's parser."""
    string_pattern = r'"(?:[^"\\]++|\\.)*+"'
    number_pattern = r"-?\d[\d.eE+-]*+"
    lossy_pattern = r"-?(?:(?:\.?\d){39}|(?:\.?\d){16,}+[eE]|[\d.]++[eE][+-]?\d{3})"
    # Each match starts where the previous one ended, skipping strings and numbers that parse without loss.
    next_lossy_pattern = rf'\G((?:{string_pattern}|[^"\d-]++|(?!{lossy_pattern}){number_pattern})*+)({number_pattern})'
    return regexp_replace(json_col, next_lossy_pattern, '$1"$2"')


def explode_records(
    df: DataFrame, json_col: str, keep_empty: bool = False
) -> DataFrame:
    """Replace a column of valid JSON arrays with one row per element: a 0-based ``position`` and a variant ``record``.

    With ``keep_empty``, an empty array produces one row in which both are null.
    """
    return _explode(df, json_col, "variant", keep_empty)


def explode_declared_records(
    df: DataFrame, json_col: str, schema: StructType
) -> DataFrame:
    """Like ``explode_records``, but flatten the fields declared in ``schema`` into columns.

    Fields can be ``string``, ``bigint``, ``boolean`` or structs of these. A value whose JSON type
    does not match the declared type becomes null without affecting the record's other fields.
    """
    field_exprs = {
        SEPARATOR.join(path): variant_as_type(
            ".".join(["record", *map(quoted, path)]), _DECLARABLE_KINDS[data_type]
        )
        for path, data_type in leaf_fields(schema)
    }
    return (
        _explode(df, json_col, _variant_leaf_ddl(schema), keep_empty=False)
        .withColumns(field_exprs)
        .drop("record")
    )


def _explode(
    df: DataFrame, json_col: str, element_type: str, keep_empty: bool
) -> DataFrame:
    elements = try_parse_json(json_col).try_cast(f"array<{element_type}>")
    explode_fn = posexplode_outer if keep_empty else posexplode
    return df.select("*", explode_fn(elements).alias("position", "record")).drop(
        json_col
    )


def _variant_leaf_ddl(data_type: DataType) -> str:
    if not isinstance(data_type, StructType):
        return "variant"
    fields = (
        f"{quoted(field.name)}: {_variant_leaf_ddl(field.dataType)}"
        for field in data_type
    )
    return f"struct<{', '.join(fields)}>"
