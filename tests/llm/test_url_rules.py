import random
from fnmatch import fnmatchcase

import duckdb
import pytest

from footfall.llm import queries, url_rules
from footfall.llm.url_rules import RULE_SCHEMA, index_rules, apply_url_rules
from tests.support import assert_same_table, to_multiset


@pytest.fixture
def judge(spark):
    def run(urls, rules):
        pages_df = spark.createDataFrame([(url,) for url in urls], "url string")
        pages_df = pages_df.selectExpr("url", "1 AS host", "2 AS token")
        result_df = apply_url_rules(pages_df, spark.createDataFrame(rules, RULE_SCHEMA))
        assert result_df.columns == ["url", "host", "token", "path", "rule", "verdict"]
        return to_multiset(result_df.drop("token"))

    return run


def test_parses_host_and_path_and_applies_longest_matching_rule(judge):
    long_path = "/de/" + "a/" * 100_000
    expected = [
        (
            "http://Sub.EXAMPLE.org/es/1?a#b",
            "sub.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/123",
            "example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        (
            "a://Ä\n.com/de/://x.org/\n",
            "Ä\n.com",
            "/de/://x.org/\n",
            "com/de/",
            "block",
        ),
        ("http://a.net/x.com/de/", "a.net", "/x.com/de/", None, "allow"),
        (f"://com{long_path}", "com", long_path, "com/de/", "block"),
        *[(url, "", "", None, "allow") for url in (None, None, "", "example.com/de/")],
    ]
    assert judge([row[0] for row in expected], queries.URL_RULES) == to_multiset(
        expected
    )


def test_indexed_lookup_matches_brute_force(judge, monkeypatch):
    monkeypatch.setattr(url_rules, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(0)

    def generate_string(alphabet, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))

    targets = [
        (generate_string("ab1.-", 6), "/" + generate_string("abA/.+(", 6))
        for _ in range(1500)
    ]
    rules = [
        (
            rng.choice(["allow", "block"]),
            generate_string("ab1.-*", 4),
            "/" + generate_string("abA/.+(*", 4),
        )
        for _ in range(600)
    ]
    expected = []
    for host, path in targets:
        matching_rules = [
            (len(h + p), action, h + p)
            for action, h, p in rules
            if fnmatchcase(f".{host}", f"*.{h}") and fnmatchcase(path, f"{p}*")
        ]
        _, verdict, rule = max(matching_rules, default=(0, "allow", None))
        expected.append((f"x://{host}{path}", host, path, rule, verdict))
    assert len({row[3] for row in expected}) > 30
    assert judge([row[0] for row in expected], rules) == to_multiset(expected)


def test_rules_are_indexed_by_rarest_complete_token(spark):
    rules = [
        ("block", "ads.example.org", "/en/1"),
        ("block", "*ads*", None),
        (None, "org", "/"),
    ]
    tokens = [("org",)] * 5 + [("example",)] * 4 + [("ads",)] * 3 + [("/en",)] * 2
    index_df = index_rules(
        spark.createDataFrame(rules * 2, RULE_SCHEMA),
        spark.createDataFrame(tokens, "token string"),
    )
    expected = [("ads.example.org/en/1", "/en"), ("*ads*", "")]
    assert to_multiset(index_df.select("rule", "token")) == to_multiset(expected)


def test_empty_tables(judge):
    assert not judge([], queries.URL_RULES)
    assert judge(["x://a/b"], []) == to_multiset(
        [("x://a/b", "a", "/b", None, "allow")]
    )


def test_url_verdicts_query_matches_reference_sql(spark, small_tables):
    connection = duckdb.connect()
    connection.read_parquet(f"{small_tables}/pages.parquet").create_view("pages")
    expected = connection.sql(queries.URL_VERDICTS_SQL).to_arrow_table()
    assert_same_table(queries.url_verdicts(spark, small_tables).toArrow(), expected)
