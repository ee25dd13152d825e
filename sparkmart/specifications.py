"""DuckDB SQL specifications of each job's expected output, independent of its Spark implementation.

Each ``<name>.sql`` file is stored next to the module that implements it. A specification queries the input tables
and can use ``{{name}}`` to reference another specification as a subquery.
"""

import re
from functools import cache
from pathlib import Path


def list_specifications() -> list[str]:
    return sorted(_files())


def get_specification_sql(name: str, **overrides: str) -> str:
    """Return a self-contained query over the input tables. ``overrides`` replaces specifications by name."""
    return overrides.get(name) or expand_references(
        _files()[name].read_text(encoding="utf-8"), **overrides
    )


def expand_references(statement: str, **overrides: str) -> str:
    """Inline each ``{{name}}`` reference as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{get_specification_sql(match[1], **overrides)})",
        statement,
    )


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
