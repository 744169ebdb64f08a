import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    collect_multiset,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tillflow.llm import url_filter
from tillflow.llm.queries import URL_RULES, url_verdicts
from tillflow.llm.url_filter import (
    Rule,
    beta_lower_bound,
    compute_host_reputation,
    classify_urls,
)
from tillflow.llm.urls import domain_and_suffix


def pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def create_outcomes_df(spark, host_counts):
    """Create a DataFrame of labelled pages from a mapping of host to (bad pages, total pages)."""
    rows = [
        (f"http://{host}/{n}", n < bad_count)
        for host, (bad_count, total) in host_counts.items()
        for n in range(total)
    ]
    return spark.createDataFrame(rows, "url string, bad boolean")


def by_the_rules(url):
    after_scheme = (url or "").partition("://")[2]
    host = re.split("[/?#]", after_scheme)[0]
    path = re.split("[?#]", after_scheme[len(host) :])[0]
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
    return host, path, rule and rule.name, rule.verdict if rule else "allow"


def test_sample_verdicts_match_url_rules(spark, sample, sample_dir):
    expected = Counter(
        (page["page_id"], *by_the_rules(page["url"])) for page in sample["pages"]
    )
    assert (
        collect_multiset(
            url_verdicts(spark, sample_dir),
            "page_id",
            "host",
            "path",
            "rule",
            "verdict",
        )
        == expected
    )


def test_classifies_edge_case_urls_without_outcomes(spark):
    urls = """https://WWW.Example.NET/en/x?y=/de/ http://example.net/EN/ http://notexample.net/en/ http://net/
        http://a.net?x=/ http://a.net:80/ http://É.example.com/de/#/ x://a.org/fr/://b.net/ example.net/en/ ://
        http://a.internet/ http://a.net http://a.net/ http://a.net/""".split()
    urls += [
        None,
        "",
        "http://a\n.net/\nb",
        "http://" + "a." * 20_000 + "net/" + "b" * 100_000,
    ]
    pages_df = with_conflicting_columns(
        pages(spark, urls), "host", "verdict", "domain", "alpha"
    )
    classified_df = classify_urls(pages_df, create_outcomes_df(spark, {}), URL_RULES)
    assert collect_multiset(
        classified_df, "host", "path", "rule", "verdict"
    ) == Counter(map(by_the_rules, urls))
    assert preserves_conflicting_columns(classified_df, pages_df)
    assert (
        classify_urls(pages(spark, []), create_outcomes_df(spark, {})).collect() == []
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_host_reputation_uses_domain_and_suffix_priors(spark, broadcast_limit):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    host_counts = {
        f"{subdomain}.site{n}.test": (n % 3, 20)
        for n in range(30)
        for subdomain in ("www", "blog")
    }
    host_counts |= {f"h{n}.farm.test": (19 - n % 2, 20) for n in range(12)}
    host_counts |= {f"junk{n}.invalid": (5, 5) for n in range(40)}
    host_counts |= {
        "unlucky.site1.test": (1, 1),
        "single.test": (1, 1),
        "hacked.site2.test": (900, 1000),
    }
    expected = {
        "www.site1.test": "allow",
        "unlucky.site1.test": "allow",
        "single.test": "allow",
        "hacked.site2.test": "block",
        "unseen.site2.test": "allow",
        "h0.farm.test": "block",
        "unseen.farm.test": "block",
        "pardoned.farm.test": "allow",
        "unseen.test": "allow",
    }
    pages_df = pages(
        spark, [f"https://{host}/page" for host in [*expected, "unseen.invalid"]]
    )
    classified_rows = classify_urls(
        pages_df,
        create_outcomes_df(spark, host_counts),
        [Rule("allow", "pardoned.farm.test")],
    ).collect()
    assert {
        row.host: row.verdict for row in classified_rows if row.host in expected
    } == expected
    bad_rates = {row.host: row.bad_share for row in classified_rows}
    assert bad_rates["unseen.invalid"] > 0.8 and bad_rates["unseen.test"] < 0.3


def test_dispersion_is_recovered_and_shrinkage_reduces_mse(spark):
    rng = np.random.default_rng(0)
    true_rates = {
        f"h{n}.one.test": rate for n, rate in enumerate(rng.beta(2.7, 6.3, 800))
    }
    host_counts = {
        host: (int(rng.binomial(total := 2 + len(host) % 7, rate)), total)
        for host, rate in true_rates.items()
    }
    counts_df = spark.createDataFrame(
        list(host_counts.values()), "bad long, pages long"
    ).withColumn("domain", lit("one.test"))
    assert url_filter._estimate_dispersion(counts_df, "domain") == pytest.approx(
        0.1, abs=0.035
    )

    host_rows = compute_host_reputation(
        create_outcomes_df(spark, host_counts)
    ).collect()
    shrinkage_mse = np.mean(
        [(row.bad_share - true_rates[row.host]) ** 2 for row in host_rows]
    )
    raw_mse = np.mean(
        [(row.bad / row.pages - true_rates[row.host]) ** 2 for row in host_rows]
    )
    assert shrinkage_mse < 0.6 * raw_mse
    assert np.mean(
        [true_rates[row.host] > row.bad_share_bound for row in host_rows]
    ) == pytest.approx(0.95, abs=0.03)


def test_null_outcomes_are_not_counted(spark):
    outcomes_df = spark.createDataFrame(
        [("http://a.test/", None), (None, True), (None, True)],
        "url string, bad boolean",
    )
    assert collect_multiset(
        compute_host_reputation(outcomes_df), "host", "pages", "bad"
    ) == Counter([("a.test", 0, 0), ("", 2, 2)])


def test_lower_bound_approximates_beta_quantile(spark):
    shape_params = [
        (1.5, 9.0),
        (3.0, 3.0),
        (20.0, 1.5),
        (400.0, 700.0),
        (0.2, 5.0),
        (5.0, 0.2),
    ]
    params_df = spark.createDataFrame(shape_params, "alpha double, beta double")
    for alpha, beta, bound in params_df.select(
        "*", beta_lower_bound(col("alpha"), col("beta"), 0.95)
    ).collect():
        quantile = np.quantile(
            np.random.default_rng(0).beta(alpha, beta, 200_000), 0.05
        )
        assert (
            bound == pytest.approx(quantile, abs=0.005)
            if min(alpha, beta) >= 1
            else bound <= quantile
        )


def test_extracts_registered_domain_and_suffix(spark):
    expected = {
        "a.b.example.com": ("example.com", "com"),
        "me@www.example.co.uk.:8080": ("example.co.uk", "co.uk"),
        "x.ann.pages.example": ("ann.pages.example", "pages.example"),
        "localhost": ("localhost", "localhost"),
        "192.0.2.1:80": ("192.0.2.1", ""),
        "[::1]:80": ("[::1]", ""),
        "": ("", ""),
    }
    hosts_df = spark.createDataFrame([(host,) for host in expected], "host string")
    actual = hosts_df.select(
        "host", *domain_and_suffix(col("host"), ["pages.example"])
    ).collect()
    assert {host: (domain, suffix) for host, domain, suffix in actual} == expected
