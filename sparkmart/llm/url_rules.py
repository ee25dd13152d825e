"""Allow or block URLs by host and path rules, using a sort-merge range join.

Reversing the labels turns ``www.example.com`` into ``com.example.www.``, so a host and its subdomains form one range
of keys with a common prefix. Paths with a common prefix form a range too. One sweep-line pass finds the rule hosts that
match a URL's host, and a second finds those hosts' rules that match its path. Neither side of the join has to be
small, and no Python runs on the executors.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    desc,
    explode,
    last,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    sequence,
    split,
    struct,
    translate,
    when,
)

from sparkmart.llm.rows import restored, alias_passthrough_columns
from sparkmart.operators.joins import skew_aware_join, union_all
from sparkmart.operators.ordering import with_range_partition_id
from sparkmart.scratch import materialize_to_parquet

VERDICTS = ("allow", "block")

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_HOST_STRIP_PATTERN = r"(?s)\A.*@|\.?(?::\d*+)?\z"

# Sweep-line event types. Each value is the event's change in stack depth.
_PUSH, _LOOK, _POP = 1, 0, -1


def with_url_verdict(
    pages: DataFrame, rules: DataFrame, default: str = "allow", bare_host: bool = False
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the best matching ``rule``, and the ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased; the path excludes any query or fragment. Both are empty
    for a null URL or one without ``://``. ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches
    URLs on its host or any subdomain whose path starts with the rule's path. The longest rule takes precedence, with
    ties broken by the longer host, then in favor of ``block``. If no rule matches, ``rule`` is null and the verdict is
    ``default``. Identical URLs get the same verdict.

    With ``bare_host``, any userinfo, port and trailing dot are stripped from the host so they can't bypass a rule.

    A rule with a null path matches every path. Rules with no host or a verdict outside ``VERDICTS`` are ignored.
    URLs are never truncated. Other columns pass through unless an output column has the same name. Empty input
    returns no rows.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}, not {default!r}")
    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    if bare_host:
        host = regexp_replace(host, _HOST_STRIP_PATTERN, "")
    df = alias_passthrough_columns(pages, host=_ascii_lower(host), path=path)
    distinct_urls = materialize_to_parquet(
        df.select("host", "path").distinct(), "addresses"
    )
    rules = materialize_to_parquet(_normalize_rules(rules), "url-rules")

    by_host = distinct_urls.withColumn("key", _host_key(col("host")))
    host_matches = materialize_to_parquet(
        prefix_join(by_host, rules.select(col("host_key").alias("prefix"))),
        "rule-hosts",
    )
    by_path = host_matches.select(
        "host", "path", _rule_key(col("prefix"), col("path")).alias("key")
    )
    rule_matches = materialize_to_parquet(
        prefix_join(by_path, rules.select("prefix")), "fitting-rules"
    )
    precedence = struct(
        length("rule").alias("length"),
        length("host_key").alias("depth"),
        "verdict",
        "rule",
    )
    best_matches = (
        skew_aware_join(rule_matches, rules, ["prefix"])
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("winner"))
    )

    df = skew_aware_join(
        df,
        materialize_to_parquet(best_matches, "url-verdicts"),
        ["host", "path"],
        "left",
    )
    verdict = coalesce("winner.verdict", lit(default))
    return restored(
        df,
        pages,
        host=col("host"),
        path=col("path"),
        rule=col("winner.rule"),
        verdict=verdict,
    )


def prefix_join(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join each row of ``points`` to every distinct ``prefix`` that its ``key`` starts with, and drop ``key``.

    Points and prefix interval endpoints are sorted together into range partitions of roughly equal size. A sweep over
    each partition pushes a prefix at the start of its interval and pops it at the end. Prefix intervals nest, so the
    stack holds exactly the prefixes matching the current point. Each partition starts by pushing the intervals still
    open from earlier partitions.
    """
    passthrough_cols = [name for name in points.columns if name != "key"]
    # The byte 0xFF never occurs in UTF-8, so it sorts after anything that can follow a prefix.
    endpoints_expr = f"stack(2, binary(prefix), {_PUSH}, concat(binary(prefix), x'FF'), {_POP}) as (key, step)"
    lookups = points.withColumns({"key": col("key").cast("binary"), "step": lit(_LOOK)})
    events = union_all(
        [
            lookups,
            prefixes.select("prefix").distinct().selectExpr("prefix", endpoints_expr),
        ]
    )
    sort_keys = [col("key"), desc("step")]
    # Sorting by the passthrough columns as well lets a hot key be split across partitions.
    events = materialize_to_parquet(
        with_range_partition_id(events, [*sort_keys, *passthrough_cols]), "sweep-events"
    )

    carryover_events = (
        events.filter(col("step") != _LOOK)
        .groupBy("prefix")
        .agg(F.min("_slice").alias("opened"), F.max("_slice").alias("closed"))
        .filter("opened < closed")
        .selectExpr(
            "prefix",
            "binary(prefix) key",
            f"{_PUSH} step",
            "explode(sequence(opened + 1, closed)) as _slice",
        )
    )
    sweep_window = Window.orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Model the stack as one slot per depth, holding the prefix most recently pushed at that depth.
    slots = when(col("step") == _PUSH, array("depth")).otherwise(
        sequence(lit(1), "depth")
    )
    return (
        union_all([events, carryover_events])
        .withColumn("depth", F.sum("step").over(sweep_window.partitionBy("_slice")))
        .filter((col("step") != _POP) & (col("depth") > 0))
        .withColumn("slot", explode(slots))
        .withColumn(
            "prefix",
            last("prefix", ignorenulls=True).over(
                sweep_window.partitionBy("_slice", "slot")
            ),
        )
        .filter(col("step") == _LOOK)
        .select(*passthrough_cols, "prefix")
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(col("host").cast("string"))
    path = coalesce(col("path").cast("string"), lit(""))
    keys = _rule_key(_host_key(host), path).alias("prefix"), _host_key(host).alias(
        "host_key"
    )
    valid_rules = rules.filter((host != "") & col("verdict").isin(*VERDICTS))
    return valid_rules.groupBy(*keys, concat(host, path).alias("rule")).agg(
        F.max("verdict").alias("verdict")
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _host_key(host: Column) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _rule_key(host_key: Column, path: Column) -> Column:
    return concat(host_key, lit("/"), path)
