"""Helpers for building small synthetic text corpora."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from sparkmart.sources.tables import literal_table

# Names that collide with the operators' output or intermediate columns.
CLASHING_NAMES = (
    *(
        "score",
        "size",
        "count",
        "key",
        "found",
        "shared",
        "text_hash",
        "n_words",
        "fingerprint",
        "kept",
        "host",
    ),
    *(
        "rule",
        "epoch",
        "digest",
        "payload",
        "replacements",
        "leads",
        "start",
        "_0",
        "_salt",
        "_age",
        "_slice",
    ),
    "a.b `c`",
)


def random_text(seed: int, num_words: int, vocab_size: int = 100_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and very long texts, null and duplicate IDs, and a duplicate row."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\v\f "),
        (9004, random_text(9004, 90_000)),
        (9005, "x" * 600_000),
        (9006, "Ünï\u00a0cödé 漢字\u2003😀 \x00\x1c\x85 İ ẞ e\u0301"),
        (9007, random_text(9007, 60)),
        (9007, random_text(9007, 60)),
        (9007, random_text(9008, 70)),
        (None, random_text(9009, 80)),
        (None, random_text(9010, 55)),
        (None, None),
        (-(2**63), "one"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame with ``doc_id``, ``text`` and any columns in ``extra_schema``."""
    return literal_table(
        spark, rows, f"doc_id long, text string {extra_schema}"
    ).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(create_map(lit("own"), lit(name)).alias(name) for name in CLASHING_NAMES)
    )


def assert_passed_through(
    result_df: DataFrame, overwritten_columns: Iterable[str] = ()
) -> None:
    """Assert that each clashing column appears once and is unchanged unless listed in ``overwritten_columns``."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    row = result_df.first()
    assert {name for name in CLASHING_NAMES if row[name] != {"own": name}} == set(
        overwritten_columns
    )
