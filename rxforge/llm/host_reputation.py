"""Filter URLs by explicit rules, falling back to host reputation.

Bad-page rates follow a hierarchical beta model: a host's prior is centred on the rate of its
registered domain, the domain's on that of its public suffix, and the suffix's on the global rate.
The prior strength at each level is estimated from the variance between siblings (empirical Bayes).
Hosts with few labelled pages shrink towards their domain's rate, while hosts with many stay close
to their observed rate.

Uses only built-in Spark functions (no UDFs).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxforge.llm.frames import (
    Stored,
    alias_passthrough_columns,
    salted_join,
    restore_passthrough_columns,
    add_salt,
    collect_salts,
)

# Multi-label public suffixes. All other hosts are assumed to have a single-label suffix.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "co.uk",
    "gov.uk",
    "org.uk",
    "com.au",
    "net.au",
    "org.au",
    "co.nz",
    "co.jp",
    "co.kr",
    "co.in",
    "co.za",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "blogspot.com",
    "github.io",
)

# Prior strength as a pseudocount of pages. The default applies when it cannot be estimated.
MIN_STRENGTH = 1.0
DEFAULT_STRENGTH = 10.0
MAX_STRENGTH = 1000.0


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule that matches a host, including its subdomains, and a path prefix."""

    verdict: str
    host: str
    path: str

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A rule must allow or block, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    labelled_pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.25,
    confidence: float = 0.95,
    compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `bad_rate` and `bad_rate_low` to rows with a `url`.

    `labelled_pages` must have a `url` and a boolean `is_bad` column. `bad_rate` is the posterior
    mean of the host's bad-page rate, and `bad_rate_low` is its lower credible bound at the given
    `confidence`. The longest matching rule takes precedence, and block rules win ties. If no rule
    matches, a page is blocked when `bad_rate_low` exceeds `max_bad_rate`.

    All rows are preserved, including duplicates. URLs that are null or lack `://` get an empty host
    and path, and share one reputation. Null labels are ignored, and duplicate labels are counted
    each time. If there are no labels, every page is allowed unless a rule blocks it.
    """
    if not (0 < max_bad_rate < 1 and 0.5 < confidence < 1):
        raise ValueError("Need 0 < max_bad_rate < 1 and 0.5 < confidence < 1")
    host = url_host(F.col("url"))
    path = url_path(F.col("url"))
    url_cols = "url", host.alias("host"), path.alias("path"), _normalize_host(host)
    salted_pages = add_salt(
        pages.select(*alias_passthrough_columns(pages), *url_cols), "url"
    )
    site_labels = labelled_pages.where(F.isnotnull("is_bad")).select(
        _normalize_host(host), "is_bad"
    )
    sites = (
        site_labels.unionByName(
            salted_pages.select("site", "salt"), allowMissingColumns=True
        )
        .groupBy("site")
        .agg(
            F.count("is_bad").alias("pages"),
            F.count_if("is_bad").alias("bad"),
            collect_salts(),
        )
    )
    reputations = _apply_hierarchical_shrinkage(
        _add_domain_and_suffix(sites, compound_suffixes), max_bad_rate
    ).select(
        "site",
        "salts",
        (F.col("alpha") / (F.col("alpha") + F.col("beta"))).alias("bad_rate"),
        beta_lower_bound(F.col("alpha"), F.col("beta"), confidence).alias(
            "bad_rate_low"
        ),
    )

    reputation_verdict = F.when(
        F.col("bad_rate_low") > max_bad_rate, "block"
    ).otherwise("allow")
    return (
        salted_join(salted_pages, reputations, ["site"])
        .withColumn("ruling", _match_rule(rules, F.col("host"), F.col("path")))
        .withColumn("rule", F.col("ruling.rule"))
        .withColumn("verdict", F.coalesce("ruling.verdict", reputation_verdict))
        .select(
            *restore_passthrough_columns(
                pages, "host", "path", "rule", "verdict", "bad_rate", "bad_rate_low"
            )
        )
    )


def label_junk_pages(pages: DataFrame, max_symbols_per_word: float = 0.1) -> DataFrame:
    """Heuristically label pages as bad if their visible text has a high symbol-to-word ratio.

    Intended for pages without manual labels. The label is null when `html` is null.
    """
    markup_pattern = (
        r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
    )
    visible_text = F.col("visible")
    symbol_count = F.regexp_count(visible_text, F.lit(r"[#$%&*|]|!!"))
    word_count = F.regexp_count(visible_text, F.lit(r"\S+"))
    return pages.select(
        "url", F.regexp_replace("html", markup_pattern, " ").alias("visible")
    ).select("url", (symbol_count > max_symbols_per_word * word_count).alias("is_bad"))


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: the text after the first `://` up to `/`, `?` or `#`."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Approximate the one-sided lower bound of a beta distribution for `confidence` > 0.5.

    The odds of a beta variable are a ratio of two gamma variables, whose cube roots are
    approximately normal (Paulson, 1942).
    """
    z = NormalDist().inv_cdf(confidence)
    a = 1 / (9 * alpha)
    b = 1 / (9 * beta)
    root_numerator = (1 - a) ** 2 - z * z * a
    root_denominator = (1 - a) * (1 - b) + z * F.sqrt(
        root_numerator * b + (1 - b) ** 2 * a
    )
    odds_against = (
        beta / alpha * F.greatest(root_denominator / root_numerator, F.lit(0)) ** 3
    )
    return F.when(1 - a > z * F.sqrt(a), 1 / (1 + odds_against)).otherwise(0.0)


def _normalize_host(host: Column) -> Column:
    """Strip credentials, port and trailing dot so they cannot be used to evade a bad reputation."""
    return F.regexp_replace(host, r"(?s)^.*@|\.?(:\d*)?$", "").alias("site")


def _add_domain_and_suffix(
    sites: DataFrame, compound_suffixes: Sequence[str]
) -> DataFrame:
    def extract_suffix(extra_labels: int) -> Column:
        result = F.substring_index("site", ".", -1 - extra_labels)
        for n_labels in sorted({suffix.count(".") + 1 for suffix in compound_suffixes}):
            is_compound = F.substring_index("site", ".", -n_labels).isin(
                *compound_suffixes
            )
            longer_match = F.substring_index("site", ".", -n_labels - extra_labels)
            result = F.when(is_compound, longer_match).otherwise(result)
        return result

    is_ip_address = F.col("site").rlike(r"^[\d.]+$|^\[")
    return sites.withColumns(
        {
            "domain": F.when(is_ip_address, F.col("site")).otherwise(extract_suffix(1)),
            "suffix": F.when(is_ip_address, "").otherwise(extract_suffix(0)),
        }
    )


def _apply_hierarchical_shrinkage(sites: DataFrame, default_rate: float) -> DataFrame:
    """Add each site's posterior `alpha` and `beta`, propagating priors via suffix and domain.

    `default_rate` is the global prior mean, which applies to every site when there are no labels.
    """
    count_aggs = [F.sum("pages").alias("pages"), F.sum("bad").alias("bad")]
    sites = Stored(add_salt(sites, "site")).rows
    domains = add_salt(
        sites.groupBy("suffix", "domain").agg(*count_aggs, collect_salts()), "domain"
    )
    domains = Stored(domains).rows
    suffixes = domains.groupBy("suffix").agg(*count_aggs, collect_salts())

    total_pages, total_bad = (count or 0 for count in suffixes.agg(*count_aggs).first())
    global_rate = (total_bad + default_rate) / (total_pages + 1)
    global_stats = {
        "parent_pages": total_pages,
        "parent_bad": total_bad,
        "prior": global_rate,
    }
    level_stats = _add_posteriors(
        suffixes.withColumns({k: F.lit(v) for k, v in global_stats.items()})
    )
    for parent_key, children in (("suffix", domains), ("domain", sites)):
        priors = level_stats.select(
            parent_key,
            "salts",
            F.col("pages").alias("parent_pages"),
            F.col("bad").alias("parent_bad"),
            (F.col("alpha") / (F.col("alpha") + F.col("beta"))).alias("prior"),
        )
        level_stats = _add_posteriors(salted_join(children, priors, [parent_key]))
    return level_stats


def _add_posteriors(level_stats: DataFrame) -> DataFrame:
    level_stats = Stored(level_stats).rows
    strength = _estimate_prior_strength(level_stats)
    return level_stats.withColumns(
        {
            "alpha": strength * F.col("prior") + F.col("bad"),
            "beta": strength * (1 - F.col("prior")) + F.col("pages") - F.col("bad"),
        }
    )


def _estimate_prior_strength(level_stats: DataFrame) -> float:
    """Estimate the prior strength from the variance between siblings (method of moments).

    With intraclass correlation r, a child's squared deviation from the parent's rate p, weighted by
    its n pages, has expectation p(1 - p)(1 - n/N)(1 + (n - 1)r) when summed over siblings, where N
    is the parent's page count. The strength of the beta prior is 1/r - 1.
    """
    n_pages = F.col("pages")
    parent_rate = F.col("parent_bad") / F.col("parent_pages")
    sampling_var = (
        parent_rate * (1 - parent_rate) * (1 - n_pages / F.col("parent_pages"))
    )
    terms = (
        n_pages * (F.col("bad") / n_pages - parent_rate) ** 2,
        sampling_var,
        sampling_var * (n_pages - 1),
    )
    observed, expected, slope = (
        level_stats.where(n_pages > 0).agg(*map(F.sum, terms)).first()
    )
    if not slope:
        return DEFAULT_STRENGTH
    correlation = max((observed - expected) / slope, 1 / (1 + MAX_STRENGTH))
    return round(max(1 / correlation - 1, MIN_STRENGTH), 6)


def _match_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    """Return the name and verdict of the highest-priority matching rule, or null if none match."""
    matched_rule = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
    ):
        rule_struct = F.struct(
            F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        matched_rule = matched_rule.when(rule.fits(host, path), rule_struct)
    return matched_rule
