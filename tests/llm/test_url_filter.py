from pyspark.sql.functions import col, count_if, expr

from sensorlake.llm.url_filter import UrlRule, canonical_url, filter_urls
from sensorlake.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.texts import CLASHING_COLUMNS

RULES = [
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("allow", "org", "/fr/"),
]


def make_pages_df(spark, rows):
    df = spark.createDataFrame(list(rows), "page_id long, url string")
    return df.selectExpr("*", *(f"1 AS `{name}`" for name in CLASHING_COLUMNS))


def test_url_variants_are_canonicalized(spark):
    cases = {
        "HTTPS://someone@WWW.Example.COM.:443//a//B/?z=1&utm_source=x&a=2#top": "example.com/a/B?a=2&z=1",
        "http://example.com/?ref=x": "example.com",
        "http://example.com:8080/a?reference=1": "example.com:8080/a?reference=1",
        "http://m.example.com#a?b": "m.example.com",
        "example.com/a": None,
        "file:///a": None,
    }
    assert (
        dict(
            make_pages_df(spark, enumerate(cases))
            .select("url", canonical_url(col("url")))
            .collect()
        )
        == cases
    )


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    cases = [
        (
            "http://A.Example.NET/en/1?x#y",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://badexample.net/en/1", "badexample.net", "/en/1", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net?a=/b", "example.net", "", None, "allow"),
        (
            "https://www.example.org/fr/listed",
            "www.example.org",
            "/fr/listed",
            "org/fr/",
            "allow",
        ),
        (
            "https://www.example.org/listed/#top",
            "www.example.org",
            "/listed/",
            None,
            "block",
        ),
        ("x://É.example/a\nb://c", "É.example", "/a\nb://c", None, "allow"),
        (
            "http://example.org/" + "a" * 500_000,
            "example.org",
            "/" + "a" * 500_000,
            None,
            "allow",
        ),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    blocklist = [
        "http://example.org/listed",
        "http://example.org/listed",
        "http://example.org/fr/listed",
        None,
        "",
    ]
    result_df = filter_urls(
        make_pages_df(spark, enumerate(case[0] for case in cases)),
        make_pages_df(spark, enumerate(blocklist)),
        RULES,
    )
    assert [row[1:5] for row in result_df.orderBy("page_id").collect()] == [
        case[1:] for case in cases
    ]


def test_exact_join_removes_false_positives_from_undersized_bloom_filter(spark):
    urls_df = spark.range(30_000).selectExpr(
        "id AS page_id", "concat('http://example.com/', id) AS url"
    )
    count_exprs = [
        count_if("possible_hit"),
        count_if(expr("(verdict = 'block') != (page_id < 3000)")),
    ]
    spark.conf.set(BROADCAST_LIMIT_SETTING, 0)
    try:
        undersized_counts = (
            filter_urls(urls_df, urls_df.filter("page_id < 3000"), bits_per_url=4)
            .agg(*count_exprs)
            .first()
        )
    finally:
        spark.conf.unset(BROADCAST_LIMIT_SETTING)
    default_counts = (
        filter_urls(urls_df, urls_df.filter("page_id < 3000")).agg(*count_exprs).first()
    )
    assert undersized_counts[0] > 6_000 and 3_000 <= default_counts[0] < 3_100
    assert undersized_counts[1] == default_counts[1] == 0


def test_handles_duplicate_rows_tied_rules_and_empty_input(spark):
    pages_df = make_pages_df(spark, [(None, "http://a.org/"), (None, "http://a.org/")])
    empty_df = make_pages_df(spark, [])
    tied_rules = [UrlRule("allow", "org", "/"), UrlRule("block", "org", "/")]
    assert [
        row.verdict for row in filter_urls(pages_df, empty_df, tied_rules).collect()
    ] == ["block", "block"]
    assert filter_urls(empty_df, pages_df).collect() == []
