"""URL filtering: explicit rules first, then the reputation of the host.

Pages that a rule decides are labelled outcomes. They say how often a host's
pages are acceptable; hosts with few or no labelled pages borrow from their
registered domain, domains from their suffix, and suffixes from the whole
table, through beta-binomial priors fitted to the same outcomes.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vexillo.operators.lookup import broadcast_if_small
from vexillo.session import checkpoint_dir

#: Hosts whose reputations are sent to every executor; a longer list is joined by shuffling.
MAX_BROADCAST_HOSTS = 200_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Allows or blocks the URLs of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end; A-Z in lower case. Else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end. Empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _by_longest_rule(rules: list[Rule], field: str, host: Column, path: Column) -> Column:
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):  # the last one tested first: the longest
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        chosen = F.when(fits, F.lit(getattr(rule, field))).otherwise(chosen)
    return chosen


def _concentration(children: DataFrame, mean: str) -> Column:
    """Prior weight, in pages, of a parent's mean over its children, by the method of moments.

    The squared deviations of the children's good pages from ``mean`` exceed
    those of independent pages by a factor that grows with the correlation
    of outcomes within a child; 1/correlation - 1 is the beta prior's weight.
    """
    expected = F.col("n") * F.col(mean)
    excess = F.sum((F.col("good") - expected) ** 2 / (expected * (1 - F.col(mean)))) - F.count("*")
    correlation = F.coalesce(excess / F.nullif(F.sum(F.col("n") - 1), F.lit(0)), F.lit(0.5))
    bounded = F.greatest(F.lit(0.001), F.least(F.lit(0.999), correlation))
    return F.broadcast(children.where("n > 0").agg((1 / bounded - 1).alias("weight")))


def _shrunk(children: DataFrame, parents: DataFrame, key: str | None, out: str) -> DataFrame:
    """Adds to each child its prior (``prior``, ``weight``) and posterior mean ``out`` given the parents' means."""
    joined = children.join(parents.withColumnRenamed("mean", "prior"), key) if key else children.join(F.broadcast(parents))
    joined = joined.join(_concentration(joined, "prior"))  # one row
    return joined.withColumn(out, (F.col("good") + F.col("weight") * F.col("prior")) / (F.col("n") + F.col("weight")))


def host_reputations(outcomes: DataFrame, deviations: float = 1.645) -> DataFrame:
    """One row per host: labelled pages ``n``, ``good`` ones, and the bounds of the share of good pages.

    ``outcomes`` has ``host`` and ``good`` (boolean, null for unlabelled
    pages). ``lower`` and ``upper`` lie ``deviations`` standard deviations of
    the beta posterior from its mean. The registered domain is taken as a
    host's last two labels and the suffix as its last one.
    """
    totals = [F.sum("n").alias("n"), F.sum("good").alias("good")]
    hosts = outcomes.groupBy("host").agg(
        F.count("good").alias("n"), F.sum(F.coalesce(F.col("good"), F.lit(False)).cast("long")).alias("good")
    )
    hosts = hosts.withColumns(
        {"domain": F.substring_index("host", ".", -2), "suffix": F.substring_index("host", ".", -1)}
    )
    checkpoint_dir(outcomes.sparkSession)
    hosts = hosts.checkpoint()
    domains = hosts.groupBy("domain", "suffix").agg(*totals)
    suffixes = hosts.groupBy("suffix").agg(*totals)
    everything = hosts.agg(((F.sum("good") + 0.5) / (F.sum("n") + 1)).alias("prior"))
    suffixes = _shrunk(suffixes, everything, None, "mean").select("suffix", "mean")
    domains = _shrunk(domains, suffixes, "suffix", "mean").select("domain", "mean")
    rated = _shrunk(hosts, domains, "domain", "mean")
    spread = deviations * F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("n") + F.col("weight") + 1))
    return rated.select(
        "host", "n", "good", (F.col("mean") - spread).alias("lower"), (F.col("mean") + spread).alias("upper")
    )


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url", least_good: float = 0.5) -> DataFrame:
    """Adds host, path, rule and verdict (``allow`` or ``block``) to every page.

    The longest fitting rule decides. Other pages are blocked if even the
    upper posterior bound of their host's share of good pages is below
    ``least_good``, so a host without evidence against it is allowed. A null
    URL, or one without ``://``, has an empty host and path, and empty hosts
    share one reputation. Columns of these names are replaced.
    """
    rows = pages.drop("host", "path", "rule", "verdict").withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    rows = rows.withColumns(
        {
            "rule": _by_longest_rule(rules, "name", F.col("host"), F.col("path")),
            "verdict": _by_longest_rule(rules, "verdict", F.col("host"), F.col("path")),
        }
    )
    rated = host_reputations(rows.select("host", (F.col("verdict") == "allow").alias("good")))
    rated = rated.select(F.col("host").alias("_host"), (F.col("upper") < least_good).alias("_bad")).checkpoint()
    judged = rows.join(broadcast_if_small(rated, MAX_BROADCAST_HOSTS), F.col("host") == F.col("_host"), "left")
    by_host = F.when(F.col("_bad"), F.lit("block")).otherwise(F.lit("allow"))
    return judged.withColumn("verdict", F.coalesce("verdict", by_host)).drop("_host", "_bad")
