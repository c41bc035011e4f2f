"""Tests for URL rules and templates. All URLs are synthetic."""

from pyspark.sql import functions as F

from hitmill.llm.queries import URL_RULES, url_verdicts
from hitmill.llm.url_filters import ALLOW, BLOCK, UrlRule, filter_urls, apply_url_rules
from tests.llm.corpus import collect_sorted_by_id, with_conflicting_columns
from tests.support import assert_rows_equal, get_executed_plan, make_df

PAGE_SCHEMA = "page_id long, url string, bad boolean"
URL_RULE_CASES = {
    "https://WWW.Example.ORG/es/1?a=/b#c": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        BLOCK,
    ),
    "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", BLOCK),
    "http://example.org/EN/17": ("example.org", "/EN/17", "org/", ALLOW),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
    "http://example.org": ("example.org", "", None, None),
    "http://example.org?x=/es/": ("example.org", "", None, None),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, None),
    "://com/de/x\ny#z": ("com", "/de/x\ny", "com/de/", BLOCK),
    "x?u=ftp://É.com/fr/a://b": ("É.com", "/fr/a://b", "com/fr/", ALLOW),
    "example.org/es/": ("", "", None, None),
    None: ("", "", None, None),
}


def get_url_verdicts(spark, labelled_urls, rules=()):
    pages_df = make_df(
        spark,
        [(page_id, *page) for page_id, page in enumerate(labelled_urls)],
        PAGE_SCHEMA,
    )
    rows = collect_sorted_by_id(filter_urls(pages_df, F.col("bad"), rules))
    return {
        url: (row.template, row.verdict)
        for (url, _), row in zip(labelled_urls, rows, strict=True)
    }


def test_applies_longest_matching_rule(spark):
    result_df = apply_url_rules(
        make_df(spark, zip(URL_RULE_CASES), "url string"), URL_RULES
    )
    assert_rows_equal(
        result_df, [(url, *expected) for url, expected in URL_RULE_CASES.items()]
    )


def test_templates_propagate_labels_to_unlabelled_urls(spark):
    def make_labelled_urls(pattern, is_bad, count=12):
        return [
            (f"http://{pattern}".format(n=n, word="w" * (n + 1)), is_bad)
            for n in range(count)
        ]

    labelled_urls = [
        *make_labelled_urls("a.test/ads/{n}", True),
        *make_labelled_urls("a.test/promo/{n}", True),
        *make_labelled_urls("a.test/news/{n}", False),
        *make_labelled_urls("a.test/user/{word}/cart", True),
        *[
            (url, n % 2 == 0)
            for n, (url, _) in enumerate(
                make_labelled_urls("a.test/forum/{n}", None, 40)
            )
        ],
        *make_labelled_urls("b.test/ads/{n}", False),
        *make_labelled_urls("c.test/ads/{n}", True, count=2),
    ]
    expected = {
        "http://a.test/promo/991": ("/{ads+2}/{n}", BLOCK),
        "http://a.test/user/nobody/cart": ("/{ads+2}/*/cart", BLOCK),
        "http://a.test/promo/77": ("/{ads+2}/{n}", ALLOW),
        "http://a.test/news/991": ("/news/{n}", ALLOW),
        "http://a.test/news/0123456789abcdef": ("/news/{id}", ALLOW),
        "http://a.test/forum/991": ("/forum/{n}", ALLOW),
        "http://b.test/ads/991": ("/ads/{n}", ALLOW),
        "http://c.test/ads/991": ("/ads/{n}", ALLOW),
    }
    rules = [UrlRule(ALLOW, "a.test", "/promo/77")]
    verdicts = get_url_verdicts(
        spark, labelled_urls + [(url, None) for url in expected], rules
    )
    assert {url: verdicts[url] for url in expected} == expected


def test_filter_urls_handles_edge_cases_and_empty_input(spark):
    deep_url = "http://a.test" + "/x" * 20_000
    rows = [
        (None, None, None),
        (1, "", True),
        (2, deep_url, None),
        *[(3, "http://b.test/1", True)] * 5,
    ]
    pages_df = with_conflicting_columns(make_df(spark, rows, PAGE_SCHEMA))
    result_df = filter_urls(pages_df, F.col("bad")).select(
        "page_id", "template", "verdict"
    )
    expected = [(None, "", ALLOW), (1, "", ALLOW), (2, "/*" * 20_000, ALLOW)]
    assert_rows_equal(result_df, expected + [(3, "/{n}", BLOCK)] * 5)
    assert filter_urls(pages_df.limit(0), F.col("bad")).count() == 0


def test_url_verdicts_classifies_every_page_without_python_udfs_or_reading_html(
    spark, sample_dir
):
    pages_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    verdicts_df = url_verdicts(spark, sample_dir)
    plan = get_executed_plan(verdicts_df)
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas", "html"))
    assert (
        verdicts_df.where(F.col("verdict").isin(ALLOW, BLOCK)).count()
        == pages_df.count()
    )
    matched_df = (
        apply_url_rules(pages_df, URL_RULES)
        .where("rule IS NOT NULL")
        .select("page_id", "verdict")
    )
    assert_rows_equal(
        verdicts_df.where("rule IS NOT NULL").select("page_id", "verdict"), matched_df
    )
