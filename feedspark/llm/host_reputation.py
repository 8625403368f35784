"""URL filtering by listed rules and by the reputation of hosts.

The share of bad pages of a host is estimated from labelled pages.  Few labels
say little about a host, so each estimate is shrunk towards its parent's: host
to registered domain, domain to suffix, suffix to the whole set, with
beta-binomial priors whose strength is estimated from the labels themselves
(method of moments).  A page is blocked when the lower bound of its host's bad
share exceeds a limit.  Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedspark.llm.shared import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEVELS = ("suffix", "domain", "host")
#: Limits of a prior's strength in labels: a few groups that happen to be alike would give an infinite one.
LEAST_STRENGTH, MOST_STRENGTH = 1.0, 50.0


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A-Z lower-cased; empty for null and for urls without ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest of the rules ``host/path`` that fits, else
    nulls.  A rule fits its host and all subdomains where the path starts with
    the rule's.  The rules are a list written by people, held in the plan."""
    rule = verdict = None
    for text in sorted(rules, key=lambda r: (-len(r), r)):
        name, _, rest = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")
        rule = F.when(fits, text) if rule is None else rule.when(fits, text)
        verdict = F.when(fits, rules[text]) if verdict is None else verdict.when(fits, rules[text])
    none = F.lit(None).cast("string")
    return (none, none) if rule is None else (rule, verdict)


def _name_levels(host: Column, double_suffixes: tuple[str, ...]) -> dict[str, Column]:
    """The registered domain and the suffix that a host belongs to."""
    last_two = F.substring_index(host, ".", -2)
    double = last_two.isin(*double_suffixes) if double_suffixes else F.lit(False)
    return {
        "domain": F.when(double, F.substring_index(host, ".", -3)).otherwise(last_two),
        "suffix": F.when(double, last_two).otherwise(F.substring_index(host, ".", -1)),
    }


def _prior_strength(groups: DataFrame, mean: str) -> float:
    """How many labels the parent's estimate is worth: the beta-binomial moment
    estimate from how far the groups' shares spread around their parents'."""
    s = groups.where("labelled > 0").agg(
        F.count(F.lit(1)).alias("k"), F.sum("labelled").alias("n"),
        F.sum(F.col("labelled") * F.col("labelled") / 1.0).alias("squares"),
        F.sum(F.col("labelled") * F.pow(F.col("bad") / F.col("labelled") - F.col(mean), 2)).alias("spread"),
        (F.sum(F.col("labelled") * F.col(mean) * (1 - F.col(mean))) / F.sum("labelled")).alias("variance"),
    ).first()
    free = (s.n - s.squares / s.n - (s.k - 1)) if s.n else 0
    if not s.n or not s.variance or free <= 0:
        return MOST_STRENGTH
    gamma = (s.spread - s.variance * (s.k - 1)) / (s.variance * free)
    return float(min(max((1 - gamma) / gamma, LEAST_STRENGTH), MOST_STRENGTH)) if gamma > 0 else MOST_STRENGTH


def host_reputation(pages: DataFrame, outcomes: DataFrame, *, page_id: str = "page_id", url: str = "url",
                    bad: str = "bad", z: float = 1.645, double_suffixes: tuple[str, ...] = ("co.uk", "com.au", "co.jp", "com.br")) -> DataFrame:
    """host, labelled, bad, bad_share, bad_low, bad_high for every host of pages.

    outcomes holds page_id and bad (1 bad, 0 good; null rows are ignored).
    bad_share is the posterior mean, bad_low and bad_high are z posterior
    deviations away from it.  A host without labels gets its domain's estimate
    with wider bounds; without any labels all shares are one half.
    Only hosts are joined and grouped; each step sums before it shuffles.
    """
    labels = outcomes.select(F.col(page_id).alias("id"), F.col(bad).cast("int").alias("is_bad")).where("id is not null and is_bad is not null")
    labels = labels.groupBy("id").agg(F.max("is_bad").alias("is_bad"))
    hosts = (pages.select(F.col(page_id).alias("id"), url_host(F.col(url)).alias("host")).join(labels, "id", "left")
             .groupBy("host").agg(F.count("is_bad").alias("labelled"), F.coalesce(F.sum("is_bad"), F.lit(0)).alias("bad"))
             .withColumns(_name_levels(F.col("host"), double_suffixes)))
    hosts = stored(hosts, "hosts")
    total = hosts.agg(F.sum("labelled").alias("n"), F.sum("bad").alias("bad")).first()
    mean = (total.bad + 0.5) / (total.n + 1.0) if total.n else 0.5
    parent = None
    for level in LEVELS:
        keys = list(LEVELS[:LEVELS.index(level) + 1])
        groups = hosts.groupBy(*keys).agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
        if parent is None:
            groups = groups.withColumn("prior", F.lit(mean))
        else:
            groups = groups.join(parent.select(*keys[:-1], F.col("share").alias("prior")), keys[:-1])
        strength = _prior_strength(groups, "prior")
        parent = groups.withColumn("share", (F.col("bad") + strength * F.col("prior")) / (F.col("labelled") + strength))
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("labelled") + strength + 1))
    return parent.select("host", "labelled", "bad", F.col("share").alias("bad_share"),
                         F.greatest(F.lit(0.0), F.col("share") - z * deviation).alias("bad_low"),
                         F.least(F.lit(1.0), F.col("share") + z * deviation).alias("bad_high"))


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str], *, page_id: str = "page_id", url: str = "url",
                bad: str = "bad", limit: float = 0.5, z: float = 1.645) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, bad_share, bad_low.

    The verdict is that of the longest fitting rule; without one it is ``block``
    where the host's bad_low exceeds limit, else ``allow``.  Null urls count as
    the empty host, repeated pages give repeated rows, other columns are not read.
    Pages meet their host's row in a join that adaptive execution can split
    where one host holds much of the web.
    """
    known = host_reputation(pages, outcomes, page_id=page_id, url=url, bad=bad, z=z)
    judged = pages.select(F.col(page_id), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    own = F.when(F.col("bad_low") > limit, "block").otherwise("allow")
    return judged.join(known.select("host", "bad_share", "bad_low"), "host", "left").select(
        page_id, "host", "path", rule.alias("rule"), F.coalesce(verdict, own).alias("verdict"), "bad_share", "bad_low")
