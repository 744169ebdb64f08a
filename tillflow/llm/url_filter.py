"""URL filtering by rules and empirical-Bayes host reputation, using only DataFrame operations.

A host's share of bad pages is modelled as beta distributed around that of its registered domain, the domain's around
that of its suffix, and the suffix's around that of the whole crawl. The dispersion at each level is estimated from
the labelled pages with the beta-binomial method of moments (Kleinman, 1973).

Counts are aggregated up the hierarchy, discounted by the dispersion so that one large host cannot dominate its
domain. Priors are propagated down, each leaving out the counts of the child it applies to. A host is blocked only if
its posterior lower bound is too high: one bad page is not enough, but many bad sibling hosts can be.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    sqrt,
    struct,
    when,
)

from tillflow.llm.urls import domain_and_suffix, url_host, url_path
from tillflow.operators.lookup import lookup
from tillflow.storage import materialize, scratch_tables

# Hierarchy levels above the host. The crawl is the single root of all suffixes.
LEVELS = ("domain", "suffix", "crawl")
# Bounds on the dispersion (intraclass correlation of pages). A prior with dispersion s is worth 1 / s - 1 pages.
LEAST_SPREAD, MOST_SPREAD = 0.001, 0.9
# Used to weight nodes while estimating the dispersion, and as the fallback when no node has a sibling.
DEFAULT_DISPERSION = 0.1

VERDICT_COLUMNS = ("host", "path", "rule", "verdict", "bad_share", "bad_share_bound")


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def compute_host_reputation(
    outcomes_df: DataFrame,
    confidence: float = 0.95,
    public_suffixes: Sequence[str] = (),
) -> DataFrame:
    """Return (host, pages, bad, bad_share, bad_share_bound) for each host in ``outcomes_df`` (url, bad boolean).

    ``bad_share`` is the posterior mean, and ``bad_share_bound`` is the lower credible bound at ``confidence``.
    Null outcomes are not counted, but their hosts still appear with the inherited prior. Duplicate rows all count.
    """
    domain, suffix = domain_and_suffix(col("host"), public_suffixes)
    by_host = outcomes_df.groupBy(url_host().alias("host"))
    counts_df = by_host.agg(count("bad").alias("pages"), count_if("bad").alias("bad"))
    hosts_df = counts_df.withColumns(
        {"domain": domain, "suffix": suffix, "crawl": lit("")}
    )
    with scratch_tables(outcomes_df.sparkSession) as store:
        posteriors_df = _with_posteriors(store(hosts_df), LEVELS, store)
        alpha, beta = col("alpha"), col("beta")
        bound = beta_lower_bound(alpha, beta, confidence).alias("bad_share_bound")
        return materialize(
            posteriors_df.select(
                "host",
                "pages",
                "bad",
                (alpha / (alpha + beta)).alias("bad_share"),
                bound,
            )
        )


def classify_urls(
    pages_df: DataFrame,
    outcomes_df: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    public_suffixes: Sequence[str] = (),
) -> DataFrame:
    """Add the VERDICT_COLUMNS to ``pages_df`` (url). The verdict is "allow" or "block".

    The longest matching rule applies, with ties broken by rule order. If none matches, ``rule`` is null and the page
    is blocked when its host's lower bound from ``compute_host_reputation`` on ``outcomes_df`` exceeds
    ``max_bad_share``.

    Null URLs and URLs without ``://`` get an empty host and path, and are grouped as one host. URLs are never
    truncated, and duplicate rows get the same verdict. Without outcomes, only rules can block. Existing
    VERDICT_COLUMNS are replaced, other columns pass through (including nulls), and empty input produces empty output.
    """
    all_urls_df = outcomes_df.select("url", "bad").unionByName(
        pages_df.select("url"), allowMissingColumns=True
    )
    reputation_df = compute_host_reputation(all_urls_df, confidence, public_suffixes)
    parsed_df = pages_df.drop(*VERDICT_COLUMNS).select(
        struct("*").alias("row"), url_host().alias("host"), url_path().alias("path")
    )
    reputation_verdict = when(
        col("bad_share_bound") > max_bad_share, "block"
    ).otherwise("allow")
    rule_matches = (
        when(rule.fits(col("host"), col("path")), lit([rule.name, rule.verdict]))
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    decision = coalesce(*rule_matches, array(lit(None), reputation_verdict))
    classified_df = lookup(parsed_df, reputation_df, ["host"]).withColumns(
        {"rule": decision[0], "verdict": decision[1]}
    )
    return classified_df.select("row.*", *VERDICT_COLUMNS)


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return a beta distribution's lower bound at ``confidence``, using Paulson's (1942) cube-root approximation.

    The approximation requires alpha >= 1 and beta >= 0.25. Below these limits the bound errs on the low side.
    """
    z = NormalDist().inv_cdf(confidence)
    beta = greatest(beta, lit(0.25))
    var_a, var_b = 1 / (9 * alpha), 1 / (9 * beta)
    numerator = greatest((1 - var_a) ** 2 - var_a * z**2, lit(0.0))
    cube_root = numerator / (
        (1 - var_a) * (1 - var_b)
        + z * sqrt(numerator * var_b + (1 - var_b) ** 2 * var_a)
    )
    return when(alpha >= 1, 1 - beta / (beta + alpha * cube_root**3)).otherwise(0.0)


def _with_posteriors(
    counts_df: DataFrame, levels: Sequence[str], store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add the beta posterior (alpha, beta) to ``counts_df`` (pages, bad), recursing through the parent ``levels``."""
    pages, bad = col("pages"), col("bad")
    if not levels:
        return counts_df.withColumns({"alpha": 1 + bad, "beta": 1 + pages - bad})
    parent_key = levels[0]
    dispersion = _estimate_dispersion(counts_df, parent_key)
    discount = _discount_factor(dispersion)
    rollup_df = counts_df.groupBy(*levels).agg(
        F.sum(pages * discount).alias("pages"), F.sum(bad * discount).alias("bad")
    )
    parents_df = store(
        _with_posteriors(store(rollup_df), levels[1:], store).select(
            parent_key, "alpha", "beta"
        )
    )

    # The prior variance combines the dispersion between siblings with the uncertainty of the parent estimate.
    leave_one_out_count = col("alpha") + col("beta") - pages * discount
    prior_mean = (col("alpha") - bad * discount) / leave_one_out_count
    prior_weight = 1 / (dispersion + (1 - dispersion) / (leave_one_out_count + 1)) - 1
    posterior = {
        "alpha": prior_weight * prior_mean + bad,
        "beta": prior_weight * (1 - prior_mean) + pages - bad,
    }
    return lookup(counts_df, parents_df, [parent_key]).withColumns(posterior)


def _estimate_dispersion(counts_df: DataFrame, parent_key: str) -> float:
    """Estimate the overdispersion between siblings relative to binomial variance, pooled over all parents."""
    pages = col("pages")
    weight = pages * _discount_factor(DEFAULT_DISPERSION)
    share = col("bad") / pages
    total = F.sum(weight)
    mean = F.sum(weight * share) / F.sum(weight)
    binomial_term = F.sum(weight / pages) - F.sum(weight * weight / pages) / total
    moments_df = (
        counts_df.filter(pages > 0)
        .groupBy(parent_key)
        .agg(
            (
                F.sum(weight * share * share)
                - total * mean * mean
                - mean * (1 - mean) * binomial_term
            ).alias("excess"),
            (
                mean
                * (1 - mean)
                * (total - F.sum(weight * weight) / total - binomial_term)
            ).alias("scale"),
        )
    )
    excess, scale = moments_df.agg(F.sum("excess"), F.sum("scale")).first()
    if scale is None or scale < 1e-6:
        return DEFAULT_DISPERSION
    return min(max(excess / scale, LEAST_SPREAD), MOST_SPREAD)


def _discount_factor(dispersion: float) -> Column:
    """Return the inverse design effect: the weight of a correlated page relative to an independent one."""
    return 1 / (1 + greatest(col("pages") - 1, lit(0)) * dispersion)
