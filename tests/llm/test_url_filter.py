"""Tests for URL filtering against brute-force matching of every rule to every URL."""

import random

import pytest

from shelfspark.llm import queries
from shelfspark.llm.url_filter import ALLOW, BLOCK, classify_urls, create_url_rules
from shelfspark.operators import skew
from shelfspark.storage import sizes
from tests.llm.support import assert_matches_statement, make_df, write_table
from tests.support import rows

RULE_SCHEMA = "host string, path string, verdict string"
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "x://net",
    "x://net/",
    "HTTP://A.Example.NET/en/?q=/",
    "x://É.net/É#a",
]
EDGE_CASE_URLS += [
    "x://example.net/EN/",
    "x://badexample.net/en/",
    "x://example.net/en",
    "x://a.net?b/",
    "x://a.net:80/",
]
EDGE_CASE_URLS += [
    "x://a.org/fr/x://example.com/de/",
    "x://.net//",
    "x://net./",
    "x://a\n.org/fr/\n",
    f"x://{'a.' * 9000}net/",
]


@pytest.mark.parametrize(
    ("prefix_bytes", "broadcast_limit"), [(4, sizes.BROADCAST_LIMIT_BYTES), (1, 0)]
)
def test_selects_longest_matching_rule_despite_hash_prefix_collisions(
    spark, monkeypatch, prefix_bytes, broadcast_limit
):
    monkeypatch.setattr(sizes, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", skew.SAMPLED_PER_SALT)
    rng = random.Random(prefix_bytes)

    def make_url_parts(max_length):
        host = ".".join(
            rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, max_length))
        )
        return host, "".join(
            ["/", *rng.choices("xé/", k=max_length)][: rng.randint(0, max_length)]
        )

    def find_longest_match(host, path):
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        rule = max(
            matches,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2] == BLOCK),
            default=None,
        )
        return (rule[0] + rule[1], rule[2]) if rule else (None, "review")

    rules = [(*make_url_parts(4), rng.choice([ALLOW, BLOCK])) for _ in range(300)]
    url_parts = [make_url_parts(6) for _ in range(600)] + [("a.b", "/x")] * 300
    pages_df = make_df(
        spark,
        "pages",
        [
            (page_id, f"http://{host}{path}")
            for page_id, (host, path) in enumerate(url_parts)
        ],
    )
    classified_df = classify_urls(
        pages_df,
        make_df(spark, RULE_SCHEMA, rules),
        "review",
        prefix_bytes=prefix_bytes,
    )
    assert rows(classified_df, "page_id", "rule", "verdict") == [
        (page_id, *find_longest_match(*parts))
        for page_id, parts in enumerate(url_parts)
    ]


def test_handles_incomplete_rules_and_empty_rule_set(spark):
    pages_df = make_df(
        spark, "pages", [(1, "http://a.org"), (2, "http://b.org/"), (3, None)]
    )
    rules_df = make_df(
        spark,
        RULE_SCHEMA,
        [
            ("A.ORG", None, BLOCK),
            (None, "/", BLOCK),
            ("", "", BLOCK),
            ("b.org", "/", None),
        ],
    )
    assert rows(classify_urls(pages_df, rules_df), "page_id", "verdict") == [
        (1, BLOCK),
        (2, ALLOW),
        (3, ALLOW),
    ]
    assert (
        rows(
            classify_urls(pages_df, create_url_rules(spark, []), BLOCK),
            "rule",
            "verdict",
        )
        == [(None, BLOCK)] * 3
    )


def test_report_matches_reference_sql(spark, data_root, tmp_path):
    edge_cases = [
        *enumerate(EDGE_CASE_URLS),
        *enumerate(EDGE_CASE_URLS),
        (None, "x://org/fr/"),
    ]
    for data_dir in (
        str(data_root / "sf0.1"),
        write_table(tmp_path, "pages", edge_cases),
    ):
        assert_matches_statement(
            queries.url_verdicts(spark, data_dir), "url_verdicts", data_dir
        )
