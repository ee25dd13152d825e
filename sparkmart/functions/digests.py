"""Hash row content so that wide rows can be compared without shuffling them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnull, lit, struct, to_json, xxhash64
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from sparkmart.functions.columns import ColumnOrName, quoted

# Serialize timestamps in UTC with microsecond precision, so digests don't depend on session settings.
_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "true",
}
_DIGEST_FIELDS = ("high", "low")


def content_digest(*columns: ColumnOrName) -> Column:
    """Return a 128-bit hash of non-nested columns. The collision probability across a trillion rows is about 1e-15."""
    # Spark's hash functions skip nulls, so include a null indicator for each column.
    hash_inputs = [*map(isnull, columns), *columns]
    return struct(
        *(
            xxhash64(lit(seed), *hash_inputs).alias(name)
            for seed, name in enumerate(_DIGEST_FIELDS)
        )
    )


def digest_to_hex(digest: Column) -> Column:
    return concat_ws("-", *(F.hex(digest[name]) for name in _DIGEST_FIELDS))


def hashable(field: StructField) -> Column:
    """Return the field as a non-nested column. Nested values are serialized to JSON, which preserves null positions."""
    is_nested = isinstance(field.dataType, (ArrayType, MapType, StructType))
    return (
        to_json(quoted(field.name), _LOSSLESS_JSON_OPTIONS)
        if is_nested
        else col(quoted(field.name))
    )
