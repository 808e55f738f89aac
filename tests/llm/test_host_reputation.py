"""Tests for URL rules and host reputation, using synthetic hosts and pages."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxforge.llm.host_reputation import (
    UrlRule,
    beta_lower_bound,
    classify_urls,
    label_junk_pages,
)
from rxforge.llm.queries import URL_RULES
from rxforge.operators.frames import create_small_dataframe
from tests.llm.corpora import assert_colliding_columns_preserved, with_colliding_columns


def make_urls_df(spark, urls):
    return create_small_dataframe(spark, [(url,) for url in urls], "url string")


def outcomes(spark, counts):
    """Build a DataFrame of labelled pages from each host's (bad, total) page counts."""
    rows = [
        (f"http://{host}/", n < bad)
        for host, (bad, total) in counts.items()
        for n in range(total)
    ]
    return create_small_dataframe(
        spark, [*rows, ("http://unrated.org", None)], "url string, is_bad boolean"
    )


def test_applies_longest_matching_rule_and_handles_edge_case_urls(spark):
    expected = {
        "http://A.Example.COM/en/x?q=/#f": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "http://www.example.com/en/": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "x://net/fr/a://b.com/": ("net", "/fr/a://b.com/", "net/fr/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "http://" + "a." * 50_000: ("a." * 50_000, "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = with_colliding_columns(
        make_urls_df(spark, [*expected, None]), "host", "Verdict"
    )
    rows = classify_urls(pages_df, outcomes(spark, {}), URL_RULES).collect()
    assert len(rows) == len(expected) + 1
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected
    assert_colliding_columns_preserved(rows)


def test_hosts_use_domain_prior_and_are_blocked_only_with_sufficient_evidence(spark):
    counts = {f"h{n}.spam.co.uk": (27 + n % 3, 30) for n in range(6)}
    counts |= {f"h{n}.good{n % 4}.co.uk": (n % 3, 30) for n in range(16)}
    counts |= {"once.good0.co.uk": (1, 1), "hacked.good1.co.uk": (40, 60)}
    expected = {
        "http://h0.spam.co.uk/": "block",
        "http://user@H0.spam.co.uk.:8080/": "block",
        "http://h0.spam.co.uk/trusted": "allow",
        "http://unseen.spam.co.uk/": "block",
        "http://unseen.good0.co.uk/": "allow",
        "http://once.good0.co.uk/": "allow",
        "http://hacked.good1.co.uk/": "block",
        "http://tied.org/": "block",
    }
    rules = [
        UrlRule("allow", "spam.co.uk", "/trusted"),
        *(UrlRule(verdict, "tied.org", "/") for verdict in ("allow", "block")),
    ]
    classified_df = classify_urls(
        make_urls_df(spark, expected), outcomes(spark, counts), rules
    )
    assert dict(classified_df.select("url", "verdict").collect()) == expected


def test_bad_rates_approximate_posterior_mean_under_true_prior(spark, capsys):
    rng = np.random.default_rng(3)
    bad_counts = rng.binomial(20, rng.beta(2, 8, 400))
    counts = {
        f"h{index}.site.org": (count, 20)
        for index, count in enumerate(bad_counts.tolist())
    }
    classified_df = classify_urls(
        make_urls_df(spark, [f"http://{h}/" for h in counts]), outcomes(spark, counts)
    )
    for row in classified_df.collect():
        assert row.bad_rate == pytest.approx((2 + counts[row.host][0]) / 30, abs=0.025)
    classified_df.explain()
    assert not any(
        keyword in capsys.readouterr().out for keyword in ("Python", "Arrow", "Pandas")
    )


@pytest.mark.parametrize(
    ("alpha", "beta"), [(3, 9), (30, 10), (200, 900), (9, 0.3), (0.1, 5)]
)
def test_beta_lower_bound_approximates_true_quantile(spark, alpha, beta):
    bound = (
        spark.range(1)
        .select(beta_lower_bound(F.lit(alpha), F.lit(beta), 0.95))
        .first()[0]
    )
    samples = np.random.default_rng(0).beta(alpha, beta, 200_000)
    assert bound == pytest.approx(np.quantile(samples, 0.05), abs=0.01)


def test_junk_label_counts_only_visible_symbols(spark):
    pages = {
        "plain": "<style>* {a: 1%}</style><script>a && b || '</p>'</script><p>Fish &amp; chips</p>",
        "littered": "<p>win$$$ big%%% now!!</p>",
        "empty": "",
        "missing": None,
    }
    labels = label_junk_pages(
        create_small_dataframe(spark, pages.items(), "url string, html string")
    ).collect()
    assert dict(labels) == {
        "plain": False,
        "littered": True,
        "empty": False,
        "missing": None,
    }


def test_handles_empty_input(spark):
    assert (
        classify_urls(make_urls_df(spark, []), outcomes(spark, {}).limit(0)).collect()
        == []
    )
