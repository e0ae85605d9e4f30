"""URL filter: fixed host and path rules, and association rules mined from labelled URLs.

Spark's FP-growth finds the combinations of URL tokens that are frequent among
the URLs labelled as unwanted.  Those that seldom occur in other labelled URLs
become rules, without those that a shorter rule makes superfluous.  Rules are
indexed by one token each; a URL looks up its tokens in that index and is blocked
if it holds all tokens of a rule.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import json
import math
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insiderlake.llm.store import stored
from insiderlake.operators.joins import bounded_broadcast

# Unwanted URLs that hold a rule's tokens, at least; fewer may agree by chance.
MIN_URLS = 20
# The same as a share of the unwanted URLs, which bounds how many rules there can be.
MIN_SUPPORT = 0.0001
# Share of the labelled URLs with a rule's tokens that are unwanted.
MIN_CONFIDENCE = 0.8
MAX_BROADCAST_COMBINATIONS = 200_000


class Rule(NamedTuple):
    """What happens to URLs of a host and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null and without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, capitals, capitals.lower()), path


def tokens(url: Column) -> Column:
    """Distinct runs of letters and digits in a URL, in lower case; empty for null."""
    return F.array_distinct(F.filter(F.split(F.lower(F.coalesce(url, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda t: t != ""))


def mine(urls: DataFrame, url_col: str = "url", unwanted_col: str = "unwanted", min_support: float = MIN_SUPPORT,
         min_confidence: float = MIN_CONFIDENCE) -> list[list[str]]:
    """Token combinations that mark unwanted URLs, from URLs with a boolean label (null labels take no part).

    A combination occurs in at least ``MIN_URLS`` unwanted URLs and in the share ``min_support`` of them.
    """
    labelled = urls.where(F.col(unwanted_col).isNotNull()).select(tokens(F.col(url_col)).alias("tokens"), F.col(unwanted_col).alias("unwanted"))
    labelled = stored(labelled, "labelled-urls")
    count, unwanted = labelled.agg(F.count("*"), F.count_if("unwanted")).first()
    least = max(MIN_URLS, math.ceil(min_support * unwanted))
    if unwanted < least:
        return []

    singles = labelled.select(F.explode("tokens").alias("token"), "unwanted").groupBy("token").agg(F.count("*").alias("n"), F.count_if("unwanted").alias("bad"))
    frequent = singles.where(F.col("bad") >= least).select("token", F.col("bad") >= min_confidence * F.col("n"), F.col("n") == count).collect()
    found = [[token] for token, marks, _ in frequent if marks]
    # Longer combinations need neither tokens that are rules themselves nor those that every URL holds.
    useful = [token for token, marks, everywhere in frequent if not marks and not everywhere]
    baskets = labelled.select(F.filter("tokens", lambda t: t.isin(useful)).alias("tokens"), "unwanted")

    # Half a URL less keeps the rounded share from asking for one more.
    model = FPGrowth(itemsCol="tokens", minSupport=(least - 0.5) / unwanted).fit(baskets.where("unwanted"))
    combinations = model.freqItemsets.where(F.size("items") > 1).select("items", F.col("freq").alias("bad"))
    combinations = stored(combinations, "url-token-combinations")
    # Other URLs look up the combinations by the first token, which is the rarest; URLs alike in useful tokens do so once.
    others = baskets.where("not unwanted").groupBy("tokens").agg(F.count("*").alias("n")).select("tokens", "n", F.explode("tokens").alias("token"))
    held = (F.col("token") == F.col("items")[0]) & (F.size(F.array_except("items", "tokens")) == 0)
    clean = others.join(bounded_broadcast(combinations, MAX_BROADCAST_COMBINATIONS), held).groupBy("items").agg(F.sum("n").alias("clean"))
    sure = F.col("bad") >= min_confidence * (F.col("bad") + F.coalesce("clean", F.lit(0)))
    found += [items for (items,) in combinations.join(clean, "items", "left").where(sure).select(F.array_sort("items")).collect()]

    rules: list[list[str]] = []
    for rule in sorted(found, key=lambda rule: (len(rule), rule)):
        if not any(set(shorter) <= set(rule) for shorter in rules):
            rules.append(rule)
    return rules


def holds_rule(url: Column, rules: list[list[str]]) -> Column:
    """Whether a URL holds all tokens of one of the rules, by an index from a rule's longest token to the rule."""
    if not rules:
        return F.lit(False)
    index: dict[str, list[list[str]]] = {}
    for rule in rules:
        index.setdefault(max(rule, key=lambda t: (len(t), t)), []).append(rule)
    known = F.from_json(F.lit(json.dumps(index)), "map<string, array<array<string>>>")
    own = tokens(url)
    return F.exists(own, lambda t: F.coalesce(F.exists(F.element_at(known, t), lambda rule: F.size(F.array_except(rule, own)) == 0), F.lit(False)))


def judge(urls: DataFrame, fixed: list[Rule], mined: list[list[str]], url_col: str = "url") -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    The longest fixed rule that fits decides and is named in ``rule``; without
    one, ``rule`` is null and the mined rules decide.  All rows and other
    columns stay; columns with the added names are replaced.
    """
    host, path = host_and_path(F.col(url_col))

    def first_fit(value) -> Column:
        chosen = F.lit(None).cast("string")
        for rule in sorted(fixed, key=lambda r: len(r.host + r.path)):
            fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
            chosen = F.when(fits, F.lit(value(rule))).otherwise(chosen)
        return chosen

    mined_verdict = F.when(holds_rule(F.col(url_col), mined), "block").otherwise("allow")
    return urls.withColumns({"host": host, "path": path, "rule": first_fit(lambda r: r.host + r.path),
                             "verdict": F.coalesce(first_fit(lambda r: r.verdict), mined_verdict)})
