"""Test URL verdicts against a brute-force evaluation of every rule on every URL."""

from collections import Counter

import pytest

from skytally.llm import frames, queries, urls
from skytally.llm.__main__ import main
from skytally.session import session_settings
from tests.llm.corpus import assert_matches_sql, table, row_counts

URLS = [
    "https://WWW.Example.ORG/es/1?x=/en/",
    "http://example.org/en/15#top",
    "http://example.org/en/2",
    "http://example.org/ES/",
    "http://notexample.org/es/",
    "http://a.b.c.d.e.f.g.com/de/x",
    "http://com/fr/",
    "http://example.org",
    "http://example.org?/es/",
    "http://example.org:8080/es/",
    "http://İ.org/a\nb://com/de/",
    "://.org/",
    "example.org/es/",
    "http://example.com/de/" + "x" * 100_000,
    "",
    None,
]
PAGES = [*enumerate(URLS), (0, URLS[0]), (0, URLS[2]), (None, URLS[5])]


def make_pages_df(spark, rows=PAGES):
    return table(spark, "page_id long, url string", rows)


def test_edge_case_url_verdicts_match_sql(spark):
    result_df = urls.evaluate_urls(
        make_pages_df(spark), urls.build_rule_table(spark, queries.URL_RULES)
    )
    pages_df = make_pages_df(spark).select("page_id", "url")
    assert_matches_sql(result_df, queries.URL_VERDICTS_SQL, pages=pages_df)
    blocked_ids = {row.page_id for row in result_df.collect() if row.verdict == "block"}
    assert blocked_ids == {0, 1, 5, 13, None}


def test_cli_query_output_matches_sql(spark, sample_dir, tmp_path):
    pages_df = queries.read_table(spark, sample_dir, "pages")
    main(["url_verdicts", sample_dir, f"{tmp_path}/out"], spark)
    result_df = spark.read.parquet(f"{tmp_path}/out")
    assert_matches_sql(result_df, queries.URL_VERDICTS_SQL, pages=pages_df)


def test_prefix_collisions_cause_no_false_positives_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    rules = [("block", f"host{n}.example/") for n in range(0, 2000, 2)]
    rules_df = table(spark, "verdict string, rule string", rules)
    pages_df = make_pages_df(
        spark, [(n, f"http://www.host{n}.example/a") for n in range(100)]
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = row_counts(
            urls.evaluate_urls(pages_df, rules_df, prefix_bytes=1), "page_id", "verdict"
        )
    assert actual == Counter((n, "allow" if n % 2 else "block") for n in range(100))


def test_handles_ties_bare_hosts_and_invalid_rules(spark):
    rules = [
        ("allow", "a.bc/"),
        ("block", "bc/xy"),
        ("allow", "D.e/"),
        ("block", "d.e/"),
    ]
    rules += [
        ("allow", "bare.example"),
        ("allow", "/"),
        ("maybe", "f/"),
        ("allow", None),
    ]
    input_urls = ["x://a.bc/xy", "x://d.e/", "x://bare.example", "x:///", "x://f/"]
    result_df = urls.evaluate_urls(
        make_pages_df(spark, list(enumerate(input_urls))),
        urls.build_rule_table(spark, rules),
        default=urls.BLOCK,
    )
    assert [row[3:] for row in sorted(result_df.collect())] == [
        ("a.bc/", "allow"),
        ("d.e/", "block"),
        ("bare.example", "allow"),
        (None, "block"),
        (None, "block"),
    ]


@pytest.mark.parametrize(("rows", "listed"), [([], queries.URL_RULES), (PAGES[:2], [])])
def test_empty_tables(spark, rows, listed):
    result_df = urls.evaluate_urls(
        make_pages_df(spark, rows), urls.build_rule_table(spark, listed)
    )
    assert [row.verdict for row in result_df.collect()] == ["allow"] * len(rows)
