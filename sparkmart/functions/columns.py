"""Quote identifiers and escape literals for use in Spark SQL."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote an identifier so that dots and backticks in it are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value: str | bool | int | float) -> str:
    """Format a value as a Spark SQL literal. Braces are escaped to prevent ``${name}`` variable substitution."""
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("{", "\\{")
            + "'"
        )
    if isinstance(value, float):
        return f"double('{value!r}')"
    if isinstance(value, int):
        return str(value)
    raise TypeError(f"a {type(value).__name__} can't be written as a literal")
