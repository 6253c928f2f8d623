import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from giftferry.llm.bloom import BloomFilter
from giftferry.llm.queries import page_verdicts
from giftferry.llm.query_sql import PAGE_VERDICTS
from giftferry.llm.url_filter import canonical_url, filter_urls
from tests.support import (
    assert_same_rows,
    configured,
    make_df,
    run_sql,
    sample_dir,
    values,
)

RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("a.example.org", "/en/1", "allow"),
    ("com", "/de/", "block"),
    ("b.com", "/d", "allow"),
    ("b.net", "", "block"),
]


def make_urls_df(spark, urls):
    return make_df(spark, "url string", [(url,) for url in urls])


def make_rules_df(spark, rows):
    return make_df(spark, "host string, path string, verdict string", rows)


def reference_url_verdict(url, blocklist):
    host, path = (
        match.groups()
        if (match := re.search("://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    host = host.encode().lower().decode()
    matching_rules = [
        (len(h + p), v, h + p)
        for h, p, v in RULES
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    _, verdict, rule = max(
        matching_rules, default=(0, "block" if url in blocklist else "allow", None)
    )
    return url, host, path, rule, url in blocklist, verdict


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = spark.range(60_000).select(F.xxhash64("id"))
    bloom = BloomFilter.build(
        spark.range(10_000).select(F.xxhash64("id")), bits_per_key=16, max_bytes=10**6
    )
    hits = bloom.might_contain(hashes.toArrow()[0].to_numpy())
    assert hits[:10_000].all() and np.mean(hits[10_000:]) < 0.005


def test_url_variants_share_a_canonical_form(spark):
    variants_by_canonical = {
        "a.test/x?a=1&b=2": [
            "http://a.test/x?b=2&a=1",
            "HTTPS://u:p@WWW.A.test.:443//x/./?utm_source=f&a=1&b=2#top",
        ],
        "a.test": ["http://a.test", "http://a.test/?", "http://a.test#x?y"],
        "a.test:8080/X": ["http://a.test:8080/X"],
        "a.test/~b/c": [
            "http://a.test/%7eb/%63",
            "http://a.test/x/y/../../~b/c",
            "http://a.test/../~b/d/%2E%2e/c/",
        ],
        "a.test/a%2Fb%E9?q=%26a": ["http://a.test/a%2fb%e9?%71=%26%61"],
        "a.test/100%/%2541/..x": ["http://a.test/100%/%2541/..x"],
        None: [None, "", "a.test/x", "file:///x"],
    }
    urls_df = make_urls_df(
        spark, [url for variants in variants_by_canonical.values() for url in variants]
    )
    actual = urls_df.select("url", canonical_url(F.col("url"))).collect()
    assert_same_rows(
        actual,
        [
            (url, canonical)
            for canonical, variants in variants_by_canonical.items()
            for url in variants
        ],
    )


@pytest.mark.parametrize("max_filter_bytes", [64, 10**6])
def test_verdicts_are_exact_even_with_saturated_bloom_filter(spark, max_filter_bytes):
    rng = random.Random(10)
    hosts = "org xorg Example.ORG a.example.org aexample.org b.com c.com b.net É.net org:81".split()
    paths = [
        "",
        "/",
        "/es",
        "/es/x",
        "/ES/",
        "/en/1",
        "/en/12",
        "/de/",
        "/x/de/",
        "/\n",
    ]
    urls = [
        f"http://{rng.choice(hosts)}{rng.choice(paths)}?n={n}#/es/" for n in range(1500)
    ]
    blocklisted_urls = set(urls[:600])
    urls += [
        None,
        "",
        "example.org/es/",
        "://",
        "a?b=http://org/",
        "http://" + "a." * 20_000 + "org/",
    ]
    urls += [urls[0]] * 700

    edge_case_rules = [
        (None, "/", "block"),
        ("net", "x", "block"),
        ("net", "/", None),
        ("B.net", None, "allow"),
    ]
    pages = make_urls_df(spark, urls).withColumns(
        {name: F.lit("kept") for name in ("entry", "found", "labels", "host")}
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        blocklist = make_urls_df(
            spark, [*blocklisted_urls, *blocklisted_urls, None, "junk"]
        )
        result = filter_urls(
            pages,
            make_rules_df(spark, RULES + edge_case_rules),
            blocklist,
            max_filter_bytes=max_filter_bytes,
        )
        actual = values(
            result,
            "url",
            "host",
            "path",
            "rule",
            "listed",
            "verdict",
            "entry",
            "found",
            "labels",
        )
    assert_same_rows(
        actual,
        [
            (*reference_url_verdict(url, blocklisted_urls), "kept", "kept", "kept")
            for url in urls
        ],
    )


def test_blocklist_matches_on_canonical_url(spark):
    pages = make_urls_df(
        spark, ["https://www.a.test/ok/../%62ad", "https://a.test/bad/../ok"]
    )
    result = filter_urls(pages, blocklist=make_urls_df(spark, ["http://a.test/bad"]))
    assert values(result, "path", "verdict") == [
        ("/bad/../ok", "allow"),
        ("/ok/../%62ad", "block"),
    ]


def test_empty_tables(spark):
    assert (
        filter_urls(make_urls_df(spark, []), make_rules_df(spark, RULES)).collect()
        == []
    )
    assert values(
        filter_urls(make_urls_df(spark, ["http://a.test/"])), "rule", "verdict"
    ) == [(None, "allow")]


def test_sample_page_verdicts_match_sql_with_non_canonical_blocklist(spark):
    folder = sample_dir("sf0.01")
    pages = spark.read.parquet(str(folder / "pages.parquet"))
    blocklist = pages.filter("page_id % 3 = 0").selectExpr(
        "replace(url, '://', '://guest@') || '#top' AS url"
    )
    marked_pages_sql = "SELECT *, url IN (SELECT url FROM pages WHERE page_id % 3 = 0) AS listed FROM pages"
    columns, expected = run_sql(
        folder, f"WITH marked_pages AS ({marked_pages_sql}) {PAGE_VERDICTS}"
    )
    result = page_verdicts(pages, blocklist)
    assert (
        result.columns == columns
        and "Python" not in result._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(result.collect(), expected)
    assert {row[3:5] for row in expected} > {
        (None, "allow"),
        (None, "block"),
        ("org/", "allow"),
    }
