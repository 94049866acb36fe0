"""Filter pages by explicit url rules and, where none fits, by their host's reputation.

A host's reputation is the share of its labelled pages that were good. Hosts
with few labelled pages borrow from their registered domain, domains from
their suffix, suffixes from the whole web: each level's posterior mean is the
beta prior of the next. How much is borrowed is estimated from the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from clicklens.llm.frames import small_side, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Second labels that belong to the suffix when a country's label follows, as in co.uk.
SHARED_SECOND_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")


@dataclass(frozen=True)
class UrlRule:
    """Allow or block the pages of a host and its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; empty without `://`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: list[UrlRule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of `rule` and `verdict`; null if none does."""
    fits = [F.when(((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path),
                   F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict")))
            for rule in sorted(rules, key=lambda r: (-len(r.text), -len(r.host), r.text, r.verdict))]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule: string, verdict: string>"))


def _domain_levels(host: Column) -> dict[str, Column]:
    """The suffix, registered domain and bare host name of a url's host."""
    name = F.regexp_replace(F.regexp_replace(host, r"^.*@", ""), r":\d*$", "")
    labels = F.split(name, r"\.")
    country = (F.length(F.element_at(labels, -1)) == 2) & (F.size(labels) > 2) & \
        F.get(labels, F.size(labels) - 2).isin(*SHARED_SECOND_LABELS)
    kept = F.when(name.rlike(r"^[\d.]+$|\]$"), 0).when(country, 2).otherwise(1)
    tail = lambda n: F.when(kept == 0, name).otherwise(F.substring_index(name, ".", -n))
    return {"suffix": F.when(country, tail(2)).otherwise(tail(1)),
            "domain": F.when(country, tail(3)).otherwise(tail(2)), "name": name}


def _posterior(counts: DataFrame, level: str) -> DataFrame:
    """Add `good_rate` and `strength` of `level` to counts that hold their parent's as `prior_rate`.

    The prior's strength follows from how much more the groups' outcomes vary
    around the prior mean than chance allows (method of moments).
    """
    chance = F.col("prior_rate") * (1 - F.col("prior_rate"))
    spread = counts.where("labelled > 0").agg(
        F.sum(F.pow(F.col("good") - F.col("labelled") * F.col("prior_rate"), 2) - F.col("labelled") * chance),
        F.sum(F.col("labelled") * (F.col("labelled") - 1) * chance)).first()
    alike = min(max((spread[0] or 0.0) / spread[1], 1e-4), 0.99) if spread[1] else 0.5
    strength = F.lit(1 / alike - 1)
    return (counts.withColumn("strength", strength + F.col("labelled"))
            .withColumn("good_rate", (strength * F.col("prior_rate") + F.col("good")) / F.col("strength"))
            .select(level, "good_rate", "strength"))


def host_reputation(outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """One row per host of `outcomes` (host, good): its good_rate and the bounds of that rate.

    `good` is 1 or 0 for labelled pages and null for others; hosts without a
    labelled page get their domain's rate with wide bounds. `rate_low` and
    `rate_high` lie `z` posterior standard deviations from the mean. With no
    labelled page at all the rate is 0.5.
    """
    counts = outcomes.groupBy("host").agg(F.count("good").alias("labelled"),
                                          F.coalesce(F.sum("good"), F.lit(0)).cast("double").alias("good"))
    hosts = stored(counts.withColumns(_domain_levels(F.col("host"))), "host-outcomes")
    whole = hosts.agg(F.sum("good"), F.sum("labelled")).first()
    prior = hosts.select("suffix").distinct().withColumn(
        "prior_rate", F.lit(((whole[0] or 0.0) + 1) / ((whole[1] or 0) + 2)))
    above = "suffix"
    for level, below in (("suffix", "domain"), ("domain", "host"), ("host", None)):
        sums = hosts.groupBy(*dict.fromkeys([level, above])).agg(F.sum("labelled").alias("labelled"),
                                                                F.sum("good").alias("good"))
        rates = stored(_posterior(sums.join(prior, above), level), f"{level}-rates")
        prior, above = rates.select(level, F.col("good_rate").alias("prior_rate")), level
    margin = F.lit(z) * F.sqrt(F.col("good_rate") * (1 - F.col("good_rate")) / (F.col("strength") + 1))
    return rates.select("host", "good_rate", F.greatest(F.col("good_rate") - margin, F.lit(0.0)).alias("rate_low"),
                        F.least(F.col("good_rate") + margin, F.lit(1.0)).alias("rate_high"))


def judged_urls(pages: DataFrame, rules: list[UrlRule], least_good_rate: float = 0.5) -> DataFrame:
    """One row per row of `pages` (page_id, url): host, path, rule, verdict and good_rate.

    The longest fitting rule decides. Pages decided by a rule are the labelled
    outcomes that hosts are rated by; a page without a rule is blocked only if
    even the upper bound of its host's rate is below `least_good_rate`. A null
    url, or one without `://`, has an empty host and path and is judged like
    any other. Other columns are ignored.
    """
    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = parsed.withColumn("_rule", matching_rule(rules, F.col("host"), F.col("path")))
    good = F.when(F.col("_rule.verdict") == "allow", 1).when(F.col("_rule.verdict") == "block", 0)
    rates = host_reputation(ruled.select("host", good.alias("good")))
    by_rate = F.when(F.col("rate_high") < least_good_rate, "block").otherwise("allow")
    return (ruled.join(small_side(rates), "host", "left")
            .select("page_id", "host", "path", F.col("_rule.rule").alias("rule"),
                    F.coalesce(F.col("_rule.verdict"), by_rate).alias("verdict"), "good_rate"))
