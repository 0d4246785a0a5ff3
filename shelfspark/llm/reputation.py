"""Filtering of urls by host reputation, learnt from labelled pages by empirical Bayes.

A host's share of bad pages is a beta-binomial estimate. Its prior is the
estimate of its registered domain, whose prior is that of its suffix, whose
prior is the share over all labelled pages. How strongly each level pulls is
taken from how much the shares of its members differ.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Endings of several labels under which anyone can register a name.
LONG_SUFFIXES = ("ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "net.au", "org.au", "co.nz", "co.za", "co.in", "co.jp", "ne.jp",
                 "or.jp", "co.kr", "com.br", "com.cn", "com.mx", "com.tr")
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for a url without ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (``host/path`` prefixes) that fits; null if none does.

    A rule fits its host and all subdomains, where the path starts with the rule's.
    """
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        name, _, start = rule.partition("/")
        same = (host == name) | host.endswith("." + name)
        fits.append(F.when(same & path.startswith("/" + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _pull(groups: DataFrame) -> float:
    """Pages that the prior counts for: high where the groups' shares barely differ (method of moments)."""
    chance = F.col("prior") * (1 - F.col("prior"))
    row = groups.agg(F.sum(F.col("pages") * (F.col("bad") / F.col("pages") - F.col("prior")) ** 2).alias("spread"),
                     F.sum(chance).alias("chance"), F.sum(chance * (F.col("pages") - 1)).alias("more")).first()
    if not row["more"]:
        return 10.0
    between = max((row["spread"] - row["chance"]) / row["more"], 1e-3)
    return min(max(1 / between - 1, 1.0), 1000.0)


def suffix_size(host: Column, long_suffixes: Sequence[str]) -> Column:
    """Labels in the host's suffix: those of the longest of ``long_suffixes`` that it ends with, or one."""
    fits = [F.when(host.endswith("." + suffix), suffix.count(".") + 1) for suffix in sorted(long_suffixes, key=len, reverse=True)]
    return F.coalesce(*fits, F.lit(1))


def host_reputation(hosts: DataFrame, outcomes: DataFrame, sureness: float = 1.64, long_suffixes: Sequence[str] = LONG_SUFFIXES) -> DataFrame:
    """``host``, ``bad_share`` and ``surely_bad``, a lower bound of the share, for each distinct host.

    ``hosts`` has ``host``; ``outcomes`` has ``host`` and ``is_bad`` (boolean,
    nulls ignored), one row per labelled page. A host without labelled pages has its
    domain's estimate, else its suffix's, else the overall one. Without any
    outcome all shares are 0. The registered domain is one label more than the
    suffix, which is the last label or the longest fitting one of ``long_suffixes``.
    """
    shared_dir(hosts.sparkSession)
    labels = F.split("host", r"\.")
    size = suffix_size(F.col("host"), long_suffixes)
    names = [F.col("host"), *(F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".") for n in (size + 1, size))]
    levels = ["host", "domain", "suffix"]
    known = (outcomes.where("is_bad is not null and host is not null").groupBy("host")
             .agg(F.count("*").alias("pages"), F.sum(F.col("is_bad").cast("int")).alias("bad"))
             .select("pages", "bad", *(n.alias(level) for n, level in zip(names, levels, strict=True))).checkpoint())
    total = known.agg(F.sum("bad"), F.sum("pages")).first()
    overall = (total[0] or 0) / (total[1] or 1)
    result = hosts.where("host is not null").select("host").distinct().select(
        *(n.alias(level) for n, level in zip(names, levels, strict=True)))
    result = result.withColumn("share", F.lit(float(overall))).withColumn("weight", F.lit(0.0))
    priors = None
    for level in reversed(levels):
        groups = known.groupBy(*levels[levels.index(level):]).agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
        groups = groups.join(priors, levels[levels.index(level) + 1]) if priors is not None else groups.withColumn(
            "prior", F.lit(float(overall)))
        pull = _pull(groups)
        estimates = groups.select(level, ((F.col("bad") + pull * F.col("prior")) / (F.col("pages") + pull)).alias("own"),
                                  (F.col("pages") + pull).alias("count"))
        result = result.join(estimates, level, "left").withColumns(
            {"share": F.coalesce("own", "share"), "weight": F.coalesce("count", "weight")}).drop("own", "count")
        priors = estimates.select(level, F.col("own").alias("prior"))
    doubt = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("weight") + 1))
    return result.select("host", F.col("share").alias("bad_share"), (F.col("share") - sureness * doubt).alias("surely_bad"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, block: Sequence[str] = (), allow: Sequence[str] = (),
               limit: float = 0.5) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``bad_share`` of every page.

    The longest fitting rule decides. Without one, a page is blocked if its
    host's share of bad pages surely exceeds ``limit``. ``outcomes`` has ``url``
    and ``is_bad``. A null url, or one without ``://``, has an empty host and path
    and is judged as such. Repeated rows stay; other columns are not read.
    """
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    reputation = host_reputation(split, outcomes.select(host_of(F.col("url")).alias("host"), "is_bad"))
    rule = longest_rule(F.col("host"), F.col("path"), [*block, *allow])
    verdict = (F.when(F.col("rule").isin(*allow), "allow").when(F.col("rule").isNotNull(), "block")
               .when(F.col("surely_bad") > limit, "block").otherwise("allow"))
    return split.join(reputation, "host", "left").withColumn("rule", rule).select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "bad_share")
