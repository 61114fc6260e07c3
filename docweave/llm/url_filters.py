"""URL filters: curated rules first, then token combinations mined from labels.

FP-growth finds sets of URL tokens that recur on pages labelled bad. A set becomes
a rule if enough pages have it and nearly all of those are bad. Each rule
is filed under its rarest token, so a URL is only compared with the few rules
that one of its tokens leads to.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.llm.scratch import broadcast_if_few, stored

MIN_PAGES = 20
MIN_CONFIDENCE = 0.9


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, its subdomains, and the paths that begin with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: str) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A to Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path(url: str) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def curated_rule(host: str, path: str, rules: tuple[Rule, ...] = RULES) -> Column:
    """The longest rule that fits, as a struct of its name and verdict, or NULL. Of equally long ones, the first."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda rule: len(rule.name)):
        fits = F.concat(F.lit("."), F.col(host)).endswith("." + rule.host) & F.col(path).startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def tokens(host: str, path: str) -> Column:
    """A URL's distinct tokens: the parts of its host, and the words of its path without numbers."""
    parts = lambda kind, found: F.transform(F.filter(found, lambda t: t != ""), lambda t: F.concat(F.lit(kind), t))
    words = F.split(F.regexp_replace(F.lower(F.col(path)), "[0-9]+", " "), r"[^\p{L}]+")
    return F.array_distinct(F.concat(parts("host:", F.split(F.col(host), r"\.")), parts("path:", words)))


def _units(groups: DataFrame, needed: int) -> DataFrame:
    """Tokens on at least ``needed`` bad pages: ``item`` stands for all tokens ``together`` on exactly the same ones.

    Otherwise every part of a long URL that recurs would be a set of its own.
    """
    each = groups.where("n_bad > 0").select("n_bad", F.xxhash64("tokens").cast("decimal(38,0)").alias("place"), F.explode("tokens").alias("token"))
    found = each.groupBy("token").agg(F.sum("n_bad").alias("n_bad"), F.sum("place").alias("places"), F.count("*").alias("n")).where(F.col("n_bad") >= needed)
    return found.groupBy("n_bad", "places", "n").agg(F.min("token").alias("item"), F.collect_list("token").alias("together")).select("item", "together")


def _filed(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Token sets (``id, tokens``) as ``id, key, others``, each under its rarest token."""
    frequency = groups.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("freq"))
    each = sets.select("id", "tokens", F.explode("tokens").alias("token")).join(frequency, "token")
    rarest = each.groupBy("id").agg(F.min_by("token", F.struct("freq", "token")).alias("key"), F.first("tokens").alias("tokens"))
    return rarest.select("id", "key", F.array_except("tokens", F.array("key")).alias("others"))


def _holding(urls: DataFrame, index: DataFrame) -> DataFrame:
    """``urls`` beside each filed set whose tokens they all have. A URL meets a set only once, through its key."""
    near = broadcast_if_few(index)
    return urls.withColumn("key", F.explode("tokens")).join(near, "key").where(F.size(F.array_except("others", "tokens")) == 0)


def mine(samples: DataFrame, min_pages: int = MIN_PAGES, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules (``id, key, others``) from labelled rows of ``tokens`` and ``bad``, each filed under its rarest token.

    A set of tokens is a rule if at least ``min_pages`` pages have it and ``min_confidence`` of these are bad,
    however many other pages there are. FP-growth looks for sets on bad pages only, where a rule must be
    frequent; how many pages have them is then counted over all. Too few bad pages give no rules.
    """
    spark, needed = samples.sparkSession, ceil(min_pages * min_confidence)
    groups = stored(samples.groupBy("tokens").agg(F.count("*").alias("n"), F.count_if("bad").alias("n_bad")), "url-tokens")
    n_bad = groups.agg(F.sum("n_bad")).first()[0] or 0
    if n_bad < needed:
        return spark.createDataFrame([], "id long, key string, others array<string>")
    units = stored(_units(groups, needed), "url-units")
    items = groups.where("n_bad > 0").select("tokens", F.explode("tokens").alias("item")).join(broadcast_if_few(units), "item")
    baskets = stored(items.groupBy("tokens").agg(F.collect_list("item").alias("items")), "url-baskets")
    bad_pages = samples.where("bad").select("tokens").join(broadcast_if_few(baskets), "tokens").select("items")
    # Half a page less than needed, so that rounding can't raise the bar. Pages without items don't count.
    total = bad_pages.count()
    if total < needed:
        return spark.createDataFrame([], "id long, key string, others array<string>")
    found = FPGrowth(itemsCol="items", minSupport=(needed - 0.5) / total).fit(bad_pages).freqItemsets
    sets = stored(found.select(F.monotonically_increasing_id().alias("id"), "items"), "url-sets")
    whole = sets.select("id", F.explode("items").alias("item")).join(broadcast_if_few(units), "item").groupBy("id").agg(F.flatten(F.collect_list("together")).alias("tokens"))
    index = stored(_filed(whole, groups), "url-sets")
    counts = _holding(groups, index).groupBy("id").agg(F.sum("n").alias("n"), F.sum("n_bad").alias("n_bad"))
    good = counts.where((F.col("n") >= min_pages) & (F.col("n_bad") >= min_confidence * F.col("n")))
    return stored(index.join(good, "id", "left_semi"), "url-rules")


def url_verdicts(pages: DataFrame, labels: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per page: page_id, host, path, ``rule`` and ``verdict``.

    The longest fitting curated rule decides. Without one, ``rule`` is NULL, and the page is blocked if its URL
    has all tokens of a mined rule. ``labels`` (page_id, bad) may cover any of the pages; NULLs teach nothing.
    Repeated pages each get a row, and a NULL URL is allowed.
    """
    rows = pages.select("page_id", host("url").alias("host"), path("url").alias("path"))
    rows = rows.select("*", tokens("host", "path").alias("tokens"), curated_rule("host", "path", rules).alias("curated"))
    known = labels.where("bad is not null").groupBy("page_id").agg(F.max("bad").alias("bad"))
    mined = mine(rows.join(known, "page_id").select("tokens", "bad"))
    open_urls = rows.where("curated is null").select("tokens").distinct()
    bad = stored(_holding(open_urls, mined).select("tokens").distinct().withColumn("blocked", F.lit(True)), "url-blocked")
    verdict = F.coalesce("curated.verdict", F.when(F.col("blocked"), "block").otherwise("allow"))
    joined = rows.join(broadcast_if_few(bad), "tokens", "left")
    return joined.select("page_id", "host", "path", F.col("curated.rule").alias("rule"), verdict.alias("verdict"))
