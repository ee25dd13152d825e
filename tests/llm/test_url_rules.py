import random
import re
from collections import Counter

from sparkmart.llm.url_rules import prefix_join, with_url_verdict
from sparkmart.sources.tables import literal_table
from tests.frames import collect_sorted_tuples
from tests.llm.corpus import ascii_lower, assert_passed_through, with_clashing_columns

RULES = "host string, path string, verdict string"
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "a/x",
        "://",
        "://a",
        "x://A.B?/x/",
        "x://a#/x",
        "x://a/x?y#z",
        "x://a:80/x",
        "x://a./x",
        "x://É.a/X",
    ),
    *(
        "x://b/y://a/x",
        "x://a/x\ny",
        "x://" + "b." * 5000 + "a/" + "x" * 100_000,
        "x://a/x/",
        "x://a/x/",
    ),
]


def brute_force_url_match(url: str | None, rules) -> tuple:
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(url_match[1]), url_match[2]) if url_match else ("", "")
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def test_prefix_join_matches_nested_prefixes_across_partitions(spark, many_tasks):
    rng = random.Random(1)
    keys = [
        "".join(rng.choices("ab\U0010ffff", k=rng.randint(0, 6))) for _ in range(300)
    ] + ["aba"] * 300
    prefixes = ["", "a", "ab", "aba", "aba", "unused", *rng.sample(keys, 60)]
    keys_df = literal_table(spark, enumerate(keys), "point long, key string")
    joined_df = prefix_join(
        keys_df, literal_table(spark, zip(prefixes), "prefix string")
    )
    expected = [
        (key_id, prefix)
        for key_id, key in enumerate(keys)
        for prefix in set(prefixes)
        if key.startswith(prefix)
    ]
    assert collect_sorted_tuples(joined_df) == sorted(expected)


def test_longest_matching_rule_takes_precedence(spark, many_tasks, without_broadcasts):
    rng = random.Random(2)

    def generate_host_and_path(max_segments: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, max_segments))
        )
        return host, "".join(
            rng.choices(["/x", "/y", "/xy", "/"], k=rng.randint(0, max_segments))
        )

    rules = [
        (*generate_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(120)
    ]
    urls = [
        *("https://{}{}".format(*generate_host_and_path(4)) for _ in range(500)),
        *EDGE_CASE_URLS,
    ]
    pages_df = with_clashing_columns(
        literal_table(spark, [(None, url) for url in urls], "page_id long, url string")
    )
    result_df = with_url_verdict(pages_df, literal_table(spark, rules, RULES))
    actual = collect_sorted_tuples(result_df, "host", "path", "rule", "verdict")
    assert Counter(actual) == Counter(brute_force_url_match(url, rules) for url in urls)
    assert_passed_through(result_df, ["host", "rule"])


def test_handles_edge_case_rules_and_falls_back_to_default_verdict(spark):
    pages_df = literal_table(
        spark, zip(["x://a", "x://b/", "x://c/", "x://d/"]), "url string"
    )
    rules = [
        ("A", None, "allow"),
        ("b", "/", "allow"),
        ("b", "/", "block"),
        ("c", "/", None),
        (None, "/", "allow"),
    ]
    result_df = with_url_verdict(
        pages_df, literal_table(spark, rules, RULES), default="block"
    )
    assert collect_sorted_tuples(result_df, "host", "rule", "verdict") == [
        ("a", "a", "allow"),
        ("b", "b/", "block"),
        ("c", None, "block"),
        ("d", None, "block"),
    ]
    assert (
        collect_sorted_tuples(
            with_url_verdict(pages_df, literal_table(spark, [], RULES)), "verdict"
        )
        == [("allow",)] * 4
    )


def test_bare_host_strips_userinfo_port_and_trailing_dot(spark):
    # The usernames and password are dummy values.
    obfuscated_hosts = ["bad.org:8080", "me:pw@a@BAD.org", "bad.org.", "me@bad.org.:"]
    urls = [
        *(
            f"http://{host}/x"
            for host in [*obfuscated_hosts, "bad.org@good.org", "[::1]:80"]
        ),
        None,
    ]
    pages_df = literal_table(spark, list(enumerate(urls)), "page_id long, url string")
    rules_df = literal_table(
        spark, [("block", "bad.org", "/")], "verdict string, host string, path string"
    )
    actual = collect_sorted_tuples(
        with_url_verdict(pages_df, rules_df, bare_host=True),
        "page_id",
        "host",
        "verdict",
    )
    allowed = [(host, "allow") for host in ("good.org", "[::1]", "")]
    assert [row[1:] for row in actual] == [("bad.org", "block")] * len(
        obfuscated_hosts
    ) + allowed
