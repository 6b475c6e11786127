import re
from importlib.resources import files

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.urls import (
    SITE_POLICY,
    URL_BLOCKLIST,
    UrlRule,
    compile_globs,
    filter_urls,
    find_first_match,
    page_url_verdicts,
    build_site_rules,
)
from tests.comparing import get_physical_plan, collect_sorted_rows

GLOB_TO_REGEX = {
    "**": ".*",
    "*": "[^/]*",
    "?": "[^/]",
    "\\*": r"\*",
    "a": "a",
    "b": "b",
    "/": "/",
    "😀": "😀",
}
glob_tokens = st.lists(st.sampled_from(list(GLOB_TO_REGEX)), max_size=7).filter(
    lambda tokens: not any(
        a in ("*", "**") and b in ("*", "**") for a, b in zip(tokens, tokens[1:])
    )
)


@given(
    st.lists(glob_tokens, max_size=40),
    st.lists(st.text("ab/*😀z", max_size=8), min_size=1),
)
@settings(deadline=None, database=None, derandomize=True)
def test_glob_automaton_matches_regex_reference(globs, urls):
    patterns = [re.compile("".join(map(GLOB_TO_REGEX.get, tokens))) for tokens in globs]
    expected = [
        next((n for n, pattern in enumerate(patterns) if pattern.fullmatch(url)), -1)
        for url in urls
    ]
    assert (
        find_first_match(
            compile_globs(["".join(tokens) for tokens in globs]), urls
        ).tolist()
        == expected
    )


def test_automaton_state_bits_carry_across_machine_words():
    globs = [f"*.site{index}.test/{'x' * index}?**" for index in range(200)]
    urls = [f".www.site{index}.test/{'x' * index}y/z" for index in range(200)]
    assert find_first_match(
        compile_globs(globs), [*urls, ".site150.test/" + "x" * 150]
    ).tolist() == [*range(200), -1]


def test_filter_applies_longest_matching_site_rule_and_handles_malformed_urls(spark):
    cases = {
        "HTTP://WWW.Example.COM/en/a?b": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "https://a.b.example.com/en/#x": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://casino.example.com/de/": (
            "casino.example.com",
            "/de/",
            "com/",
            "allow",
        ),
        "https://casino.example.org/de/": ("casino.example.org", "/de/", None, "block"),
        "https://example.org/casino": ("example.org", "/casino", None, "allow"),
        "https://example.org/x.net/es/": ("example.org", "/x.net/es/", None, "allow"),
        "https://example.com?to=http://a.net/es/": ("example.com", "", None, "allow"),
        "https://example.net:80/es/": ("example.net:80", "/es/", None, "allow"),
        "x://ÄB.net/fr/\n"
        + "é" * 20_000: ("Äb.net", "/fr/\n" + "é" * 20_000, "net/fr/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = spark.createDataFrame([(url,) for url in cases], "url string")
    verdicts_df = filter_urls(
        pages_df, [*build_site_rules(SITE_POLICY), *URL_BLOCKLIST]
    )
    assert {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            verdicts_df, "url", "host", "path", "rule", "verdict"
        )
    } == cases


def test_filter_handles_duplicates_column_collisions_and_empty_input(spark):
    pages_df = spark.createDataFrame(
        [("a://b/c", 1, 2, 3)] * 2, "url string, host int, verdict int, other int"
    )
    verdicts_df = filter_urls(pages_df, [UrlRule("block", "**")])
    assert (
        collect_sorted_rows(verdicts_df, "host", "verdict", "other")
        == [("b", "block", 3)] * 2
    )
    assert (
        collect_sorted_rows(filter_urls(pages_df, [], default="block"), "verdict")
        == [("block",)] * 2
    )
    assert filter_urls(pages_df.limit(0), URL_BLOCKLIST).collect() == []


def test_page_url_verdicts_match_reference_sql_in_single_pass(spark, sample):
    conn = duckdb.connect()
    conn.read_parquet(f"{sample}/pages.parquet").create_view("pages")
    expected = conn.sql(
        (files("tallyhouse.llm") / "sql/site_rule_matches.sql").read_text()
    ).fetchall()
    verdicts_df = page_url_verdicts(spark, sample)
    assert collect_sorted_rows(
        verdicts_df, "page_id", "host", "path", "rule"
    ) == sorted(expected)
    assert get_physical_plan(verdicts_df).count(
        "decide("
    ) == 1 and "Exchange" not in get_physical_plan(verdicts_df)
