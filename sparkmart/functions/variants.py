"""Extract values from parsed JSON by JSON type. Each ``variant_sql`` is a SQL expression of type variant."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Maps each JSON type to a prefix predicate on the Spark type name from schema_of_variant.
# A double guarantees only 15 significant digits, so higher-precision numbers get a separate type.
_TYPE_PREDICATES = {
    "string": "like 'STRING%'",
    "integer": "like 'BIGINT%'",
    "object": "like 'OBJECT%'",
    "array": "like 'ARRAY%'",
    "boolean": "like 'BOOLEAN%'",
    "null": "like 'VOID%'",
    "number": "rlike '^(DOUBLE|DECIMAL[(]([0-9]|1[0-5]),)'",
    "decimal": "rlike '^DECIMAL[(](1[6-9]|[23][0-9]),'",
}

# The Spark column type for each JSON leaf type. Arrays may contain any type, so they are stored as JSON strings.
LEAF_TYPES = {
    "string": "string",
    "integer": "bigint",
    "number": "double",
    "decimal": "string",
    "boolean": "boolean",
    "array": "string",
}


def variant_type(variant_sql: str) -> Column:
    """Return the variant's JSON type.

    One of ``object``, ``array``, ``string``, ``boolean``, ``integer`` (64-bit), ``number``, ``decimal`` or ``null``.
    """
    cases = " ".join(
        f"when schema_of_variant({variant_sql}) {predicate} then '{json_type}'"
        for json_type, predicate in _TYPE_PREDICATES.items()
    )
    return expr(f"case {cases} end")


def variant_as_type(variant_sql: str, json_type: str) -> Column:
    """Return the variant as a typed column if it matches ``json_type``, else null. A plain cast would coerce it."""
    return expr(
        f"if(schema_of_variant({variant_sql}) {_TYPE_PREDICATES[json_type]}, try_cast({variant_sql} as {LEAF_TYPES[json_type]}), null)"
    )


def variant_to_map(variant_sql: str) -> Column:
    """Cast a JSON object to ``map<string, variant>``. Any other value yields null."""
    return expr(f"try_cast({variant_sql} as map<string, variant>)")
