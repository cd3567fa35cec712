"""Filter URLs by listed rules and by mined association rules.

A listed rule names a host, which stands for all its subdomains, and the
start of a path; the longest rule that fits decides.  URLs that no listed
rule fits are judged by association rules: frequent combinations of URL
tokens among the blocked examples, mined by FP-growth, pruned by their
confidence over all URLs, and matched through an inverted index from token to
rule.

Defined results: a null URL, or one without `://`, has an empty host and path,
fits no rule and is allowed; repeated URLs get equal verdicts; an empty table,
or one without blocked examples, gives no mined rules, so that what the list
does not decide is allowed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Words in host names that mark a URL as a blocked example for the mining.
SPAM_HOST_WORDS = ("adult", "bets", "casino", "pills", "porn", "sex", "spam", "viagra", "warez", "xxx")


def url_host(url: Column) -> Column:
    after_scheme = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(after_scheme, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of the rules (verdict, text) that fits, as a struct; null if none does.

    A rule's text is a host followed by the start of a path, such as
    `example.org/en/`.
    """
    if not rules:
        return F.lit(None).cast("struct<verdict:string,rule:string>")
    longest_first = sorted(rules, key=lambda rule: (-len(rule[1]), rule))
    found = []
    for verdict, text in longest_first:
        rule_host, slash, rest = text.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        found.append(F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(text).alias("rule"))))
    return F.coalesce(*found)


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct words of host, path and query keys, each marked with where it stands; no numbers."""
    words = [
        F.transform(F.split(host, "[.-]"), lambda w: F.concat(F.lit("host="), w)),
        F.transform(F.regexp_extract_all(path, F.lit(r"[A-Za-z]+"), 0), lambda w: F.concat(F.lit("path="), w)),
        F.transform(F.regexp_extract_all(url, F.lit(r"[?&]([^=&#]+)"), 1), lambda w: F.concat(F.lit("query="), w)),
    ]
    tokens = F.array_distinct(F.concat(*words))
    return F.coalesce(F.filter(tokens, lambda t: ~t.endswith("=")), F.array().cast("array<string>"))


def mine_block_rules(examples: DataFrame, min_support: float, min_confidence: float, sure: Sequence[str] = ()) -> DataFrame:
    """Token combinations that foretell a block: tokens, confidence, support.

    `examples` has tokens and blocked.  `min_support` is a number of blocked
    examples, however many others there are; the tokens in `sure` need only one.
    A rule whose tokens contain those of another one adds nothing and is left
    out.
    """
    sure_tokens = F.array(*[F.lit(t) for t in sure]).cast("array<string>")
    # Combinations with a sure token would only repeat its own rule.
    baskets = examples.where("blocked").select(F.array_except("tokens", sure_tokens).alias("items")).where(F.size("items") > 0)
    # Half an example less, so that rounding never asks for one more.
    share = (max(1, math.ceil(min_support)) - 0.5) / max(1, baskets.count())
    frequent = FPGrowth(itemsCol="items", minSupport=min(1.0, share)).fit(baskets).freqItemsets.select("items")
    alone = examples.sparkSession.range(1).select(F.explode(sure_tokens).alias("token")).select(F.array("token").alias("items"))
    candidates = frequent.union(alone)

    # Many URLs have the same tokens, so combinations are looked up once for all of them.
    counted = examples.groupBy(F.array_sort("tokens").alias("found")).agg(F.count("*").alias("n"), F.count_if("blocked").alias("n_blocked"))
    by_token = counted.select("*", F.explode("found").alias("token"))
    # Each combination is looked up by its rarest token.
    totals = by_token.groupBy("token").agg(F.sum("n").alias("total"))
    rarest = candidates.select("items", F.explode("items").alias("token")).join(totals, "token").groupBy("items").agg(F.min_by("token", "total").alias("token"))
    fitting = by_token.join(rarest, "token").where(F.size(F.array_except("items", "found")) == 0)
    rules = (
        fitting.groupBy(F.array_sort("items").alias("tokens"))
        .agg((F.sum("n_blocked") / F.sum("n")).alias("confidence"), F.sum("n_blocked").alias("support"))
        .where(F.col("confidence") >= min_confidence)
    )
    # A smaller rule inside a larger one has its first token there.
    smaller = rules.select(F.col("tokens").alias("fewer"), F.element_at("tokens", 1).alias("token"))
    inside = (F.size("fewer") < F.size("tokens")) & (F.size(F.array_except("fewer", "tokens")) == 0)
    covered = rules.select("tokens", F.explode("tokens").alias("token")).join(smaller, "token").where(inside)
    return rules.join(covered.select("tokens"), "tokens", "left_anti")


def matched_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Per key of `urls` (key, tokens) that some rule fits: key and the most confident rule's confidence.

    The rules' tokens form an inverted index; a rule fits where as many of its
    tokens are found as it has.
    """
    index = rules.select(
        F.explode("tokens").alias("token"), F.xxhash64("tokens").alias("rule_id"), F.size("tokens").alias("needed"), "confidence"
    )
    found = urls.select("key", F.explode("tokens").alias("token")).join(index, "token")
    fitting = (
        found.groupBy("key", "rule_id")
        .agg(F.count("*").alias("n_found"), F.first("needed").alias("needed"), F.first("confidence").alias("confidence"))
        .where("n_found = needed")
    )
    return fitting.groupBy("key").agg(F.max("confidence").alias("confidence"))


def judge_urls(
    pages: DataFrame,
    listed: Sequence[tuple[str, str]],
    min_support: float = 9,
    min_confidence: float = 0.9,
    spam_words: Sequence[str] = SPAM_HOST_WORDS,
) -> DataFrame:
    """All columns of `pages` with host, path, rule, verdict and confidence.

    Blocked examples for the mining are the URLs that a listed rule blocks and
    those whose host has one of `spam_words`; all other URLs are the background
    that a token combination must stand out from.  A combination that also fits
    one of these needs nine blocked examples to reach a confidence of 0.9, so
    rarer ones could decide nothing.  `confidence` is that of the mined rule that
    blocks a URL, else null.
    """
    parts = pages.select(
        *[F.col(c) for c in pages.columns if c not in ("host", "path", "rule", "verdict", "confidence")],
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
    )
    by_list = parts.withColumn("listed", listed_rule(F.col("host"), F.col("path"), listed))
    tokens = url_tokens(F.col("url"), F.col("host"), F.col("path"))

    spam = F.arrays_overlap(F.split("host", "[.-]"), F.array(*[F.lit(w) for w in spam_words]).cast("array<string>"))
    blocked = spam | F.coalesce(F.col("listed.verdict") == "block", F.lit(False))
    examples = by_list.where("url is not null").select(tokens.alias("tokens"), blocked.alias("blocked"))
    rules = mine_block_rules(examples, min_support, min_confidence, [f"host={word}" for word in spam_words])

    # Equal URLs are judged once.
    open_urls = by_list.where("listed is null and url is not null").select(F.col("url").alias("key"), tokens.alias("tokens"))
    judged = matched_rules(open_urls.dropDuplicates(["key"]), rules)
    verdict = F.coalesce("listed.verdict", F.when(F.col("confidence").isNotNull(), "block").otherwise("allow"))
    return (
        by_list.join(judged, by_list["url"] == judged["key"], "left")
        .withColumn("confidence", F.when(F.col("listed").isNull(), F.col("confidence")))
        .withColumn("verdict", verdict)
        .withColumn("rule", F.col("listed.rule"))
        .drop("listed", "key")
    )
