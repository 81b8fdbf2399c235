"""URL filters: listed rules first, mined token combinations for the rest.

Listed rules allow or block a host with its subdomains, below a path. Labelled
urls teach the rest: FP-growth finds which combinations of url tokens go with a
block, and combinations that enough hosts and few allowed ones have become
rules for the urls that no listed rule fits. Without a table of labelled urls,
those that the listed rules judge are the labels.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.scratch import stored

#: (host, path, verdict)
LISTED = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]

#: Of all labelled hosts, and hosts at least: fewer can agree by chance.
MIN_SUPPORT = 0.005
MIN_HOSTS = 20
MIN_CONFIDENCE = 0.8

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case; empty if there is no such part."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), upper, lower)


def path_of(url: Column) -> Column:
    """What follows the host up to the query or fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def listed(host: Column, path: Column, rules: list[tuple[str, str, str]] = LISTED) -> Column:
    """The longest fitting rule as a struct (rule, verdict); null if none fits."""
    longest_first = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    fits = [(((host == h) | F.endswith(host, F.lit("." + h))) & F.startswith(path, F.lit(p)),
             F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"))) for h, p, v in longest_first]
    return reduce(lambda rest, fit: F.when(fit[0], fit[1]).otherwise(rest), reversed(fits), F.lit(None))


def tokens_of(url: Column) -> Column:
    """Distinct lower-case letter and digit runs after the ``://``."""
    rest = F.lower(F.regexp_extract(url, r"(?s)^.*?://(.*)", 1))
    return F.array_distinct(F.array_remove(F.split(F.coalesce(rest, F.lit("")), "[^a-z0-9]+"), ""))


def evidence_of(url: Column) -> Column:
    """The tokens of ``url`` without its language section (``/en/``, ``/pt-br/``).

    Listed rules go by sections, and allowing ones name only a few. Pages in
    any other section can only be labelled by a block, whatever they are, so
    the section says nothing about a url.
    """
    return tokens_of(F.regexp_replace(url, r"(?s)^(.*?://[^/?#]*/)[A-Za-z]{2}(?:[-_][A-Za-z]{2})?(?=[/?#]|$)", "$1"))


def mined_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE,
                min_hosts: int = MIN_HOSTS) -> DataFrame:
    """Token combinations that go with a block, from rows (host, tokens, blocked).

    Support is the number of blocked hosts that have the combination in a url,
    so a busy host counts once. Confidence is their share of all labelled hosts
    that have it; a host with both labels counts on both sides.

    Columns: tokens, lead (the combination's rarest token, under which it is
    indexed), confidence. Empty without labelled rows.
    """
    labelled = stored(labelled.distinct(), "labelled-urls")
    least = max(min_hosts, ceil(min_support * labelled.select("host").distinct().count()))
    single = labelled.select("host", "blocked", "tokens", F.explode("tokens").alias("token"))
    common = stored(single.where("blocked").groupBy("token").agg(F.countDistinct("host").alias("hosts"))
                    .where(F.col("hosts") >= least), "url-tokens")
    # Few tokens are on so large a share of all hosts, so they fit in every task.
    baskets = stored(single.join(F.broadcast(common), "token").groupBy("host", "blocked", "tokens")
                     .agg(F.sort_array(F.collect_set("token")).alias("items")).select("host", "blocked", "items").distinct(), "url-baskets")
    blocked = baskets.where("blocked").select("items")
    # No combination has more hosts than baskets, so none with enough hosts is missed. The half keeps rounding from asking for one more.
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(1, blocked.count()))).fit(blocked)
    found = stored(model.freqItemsets.select(F.sort_array("items").alias("needed")), "url-combinations")
    leads = stored(found.select("needed", F.explode("needed").alias("token")).join(common, "token")
                   .groupBy("needed").agg(F.min_by("token", F.struct("hosts", "token")).alias("lead")), "url-leads")
    having = (baskets.select("host", "blocked", "items", F.explode("items").alias("lead")).join(leads, "lead")
              .where(F.size(F.array_except("needed", "items")) == 0).select("needed", "lead", "host", "blocked").distinct())
    rules = having.groupBy("needed", "lead").agg(F.count_if("blocked").alias("hosts"), F.count("*").alias("all"))
    return stored(rules.where(F.col("hosts") >= least).select(
        F.col("needed").alias("tokens"), "lead", (F.col("hosts") / F.col("all")).alias("confidence"))
        .where(F.col("confidence") >= min_confidence), "url-rules")


def matching(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct urls that hold every token of some rule, with the best rule's confidence.

    A url looks up only the rules indexed under one of its own tokens.
    """
    looked_up = urls.select("url", "tokens", F.explode("tokens").alias("lead"))
    index = rules.select("lead", F.col("tokens").alias("needed"), "confidence")
    hits = looked_up.join(index, "lead").where(F.size(F.array_except("needed", "tokens")) == 0)
    return hits.groupBy("url").agg(F.max("confidence").alias("confidence"))


def _taught_by(judged: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Labels (host, tokens, blocked) from the urls that listed rules judge."""
    # The tokens that listed rules are made of decide the labels, so they say nothing about other urls.
    told = F.array_distinct(F.flatten(F.array(*[F.split(F.lit(h + p), "[^a-z0-9]+") for h, p, _ in rules])))
    return judged.where("listed is not null").select(
        "host", F.array_except(evidence_of(F.col("url")), told).alias("tokens"), (F.col("listed.verdict") == "block").alias("blocked"))


def verdicts(pages: DataFrame, rules: list[tuple[str, str, str]] = LISTED, labels: DataFrame | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page (columns page_id, url).

    ``labels`` (url, blocked) are judged urls to learn from; rows with a null
    in either column say nothing. They never overrule a listed rule.

    A url that fits neither a listed nor a mined rule is allowed, also a null
    or malformed one. Each distinct url is matched once, however many pages
    share it.
    """
    url = F.col("url")
    judged = pages.select("page_id", "url", host_of(url).alias("host"), path_of(url).alias("path")).withColumn(
        "listed", listed(F.col("host"), F.col("path"), rules))
    if labels is None:
        labelled, tokens = _taught_by(judged, rules), evidence_of(url)
    else:
        tokens = tokens_of(url)
        labelled = labels.where("url is not null and blocked is not null").select(host_of(url).alias("host"), tokens.alias("tokens"), "blocked")
    open_urls = judged.where("listed is null and url is not null").select("url").distinct().withColumn("tokens", tokens)
    blocked = stored(matching(open_urls, mined_rules(labelled)), "blocked-urls")
    return judged.join(blocked, "url", "left").select(
        "page_id", "host", "path", F.col("listed.rule").alias("rule"),
        F.coalesce("listed.verdict", F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")).alias("verdict"),
        F.when(F.col("listed").isNull(), F.col("confidence")).alias("confidence"))
