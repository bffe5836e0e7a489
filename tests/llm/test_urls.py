import pyarrow.parquet as pq
import pytest

from gaugeline.llm import jobs
from gaugeline.llm.scaling import BROADCAST_BYTES_SETTING
from gaugeline.llm.urls import apply_url_rules, build_rule_table
from gaugeline.session import session_settings
from tests.llm.support import ascii_lower, table
from tests.support import assert_same_rows, rows_of

PAGES_SCHEMA = "page_id bigint, url string, html string, verdict string"
RULES = dict.fromkeys(jobs.BLOCKED_URLS, "block") | dict.fromkeys(
    jobs.ALLOWED_URLS, "allow"
)
COLUMNS = ("page_id", "host", "path", "rule", "verdict")


def get_expected_verdict(url):
    host, slash, path = (
        (url or "").partition("://")[2].split("?")[0].split("#")[0].partition("/")
    )
    host, path = ascii_lower(host), slash + path
    host_rules = [
        rule for rule in RULES if f".{host}".endswith(f".{rule.partition('/')[0]}")
    ]
    matching_rules = [
        rule for rule in host_rules if path.startswith(rule[rule.index("/") :])
    ]
    rule = max(matching_rules, key=len, default=None)
    return host, path, rule, RULES.get(rule, "allow")


def run_judge_pages(spark, pages, redirects_df=None):
    rules_df = build_rule_table(spark, jobs.BLOCKED_URLS, jobs.ALLOWED_URLS)
    return apply_url_rules(
        table(spark, [(*page, "old") for page in pages], PAGES_SCHEMA),
        rules_df,
        redirects_df,
    )


def canonical(href):
    return f'<head><link rel="canonical" href="{href}"></head>'


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_longest_matching_rule_takes_precedence(spark, broadcast_bytes):
    urls = [
        None,
        "",
        "a.net/x",
        "http://",
        "http://A.NET/X?y#z",
        "http://b.net",
        "http://c.net:8/",
        "http://planet/",
    ]
    urls += [
        "x://example.net/en/",
        "x://w.example.net/EN/",
        "x://badexample.com/de/",
        "x://Ä.org/fr/\n😀",
    ]
    urls += ["x://d.com?u=y://e.net/", f"x://{'a.' * 50_000}net/"]
    pages = [(page_id, url, None) for page_id, url in enumerate(urls)] + [
        (None, urls[4], "")
    ] * 2
    with session_settings(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        actual = rows_of(run_judge_pages(spark, pages), *COLUMNS)
    assert_same_rows(
        actual, [(page_id, *get_expected_verdict(url)) for page_id, url, _ in pages]
    )


def test_blocks_propagate_to_aliases_unless_one_is_allowlisted(spark):
    cases = [
        ("http://a.com/1", canonical("https://SPAM.net/x?a=1&amp;b=2#top"), "block"),
        (
            "http://a.com/dir/2",
            "<META content='0; URL=../1' HTTP-EQUIV=Refresh>",
            "block",
        ),
        ("https://a.com:443/1?utm_source=feed", None, "block"),
        ("http://short.io/z", "<p>" * 100_000, "block"),
        ("http://bad.net/", canonical("//mirror.com"), "block"),
        ("http://mirror.com/", "", "block"),
        ("http://example.net/en/ok", canonical("http://shared.com/"), "allow"),
        ("http://worse.net/", canonical("http://shared.com/"), "block"),
        ("http://shared.com/", "", "allow"),
        (
            "http://a.com/1?page=2",
            '<a href="http://bad.net/">a link is no alias</a>',
            "allow",
        ),
        (
            "http://b.com/",
            "<!--{0}--><script>{0}</script>".format(canonical("http://bad.net/")),
            "allow",
        ),
        (
            "http://c.com/",
            canonical("http://[broken") + "<link rel=canonical>",
            "allow",
        ),
        (None, canonical("http://bad.net/"), "allow"),
    ]
    redirects = [
        ("http://short.io/z", "http://hop.io/"),
        ("http://hop.io/", "http://spam.net/x?a=1&b=2"),
        (None, None),
    ]
    pages = [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)]
    actual = sorted(
        run_judge_pages(
            spark, pages, table(spark, redirects, "url string, target string")
        ).collect()
    )
    assert [row.verdict for row in actual] == [verdict for _, _, verdict in cases]
    assert {(row.alias_class, row.inherited_rule) for row in actual[:4]} == {
        ("a.com/1", "net/")
    }


def test_allow_rule_wins_ties_and_invalid_rules_are_ignored(spark):
    rules = [
        ("a.com", "/", "block"),
        ("A.com", "/", "allow"),
        (None, "/", "block"),
        ("b.com", None, "block"),
    ]
    pages_df = table(
        spark,
        [(1, "x://a.com/", None, None), (2, "x://b.com", None, None)],
        PAGES_SCHEMA,
    )
    verdicts_df = apply_url_rules(
        pages_df, table(spark, rules, "host string, path string, verdict string")
    )
    assert sorted(rows_of(verdicts_df, "page_id", "verdict")) == [
        (1, "allow"),
        (2, "block"),
    ]


def test_empty_input_returns_no_verdicts(spark):
    assert (
        apply_url_rules(
            table(spark, [], PAGES_SCHEMA), build_rule_table(spark)
        ).collect()
        == []
    )


def test_url_verdicts_match_reference_on_sample(spark, sample_dir):
    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    expected = [(page["page_id"], *get_expected_verdict(page["url"])) for page in pages]
    assert_same_rows(rows_of(jobs.url_verdicts(spark, sample_dir), *COLUMNS), expected)
