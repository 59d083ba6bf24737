"""Judge URLs by explicit host and path rules, else by mined token combinations.

Tokens that stand in bad pages only, or nearly so, are rules by themselves.  Of
the others, FP-growth finds combinations that several pages labelled bad have in
common; those that few other labelled pages have become rules too.  Pages meet
a rule through its rarest token.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nordpulse.llm.work import stored, table
from nordpulse.operators.joins import broadcast_if_small

# A mined rule covers this many bad pages, whatever the number of labels, and so
# large a part of the labelled pages it covers is bad.
MIN_PAGES, MIN_CONFIDENCE = 20, 0.7
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Host and path of a rule, and its verdict.
SITE_RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
              ("net", "/es/", "block"), ("net", "/fr/", "block"))


def url_host(url: str) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(host: str, path: str) -> Column:
    """The distinct alphanumeric parts of host and path."""
    parts = F.split(F.lower(F.concat_ws("/", host, path)), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.filter(parts, lambda t: t != ""))


def _covered(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """The ``rules`` whose tokens a page all has, one row per page and rule."""
    return (pages.select("page_id", F.col("tokens").alias("has"), F.explode("tokens").alias("rarest"))
            .join(broadcast_if_small(rules), "rarest")
            .where(F.size(F.array_except("tokens", "has")) == 0).drop("has"))


def mine_rules(labelled: DataFrame) -> DataFrame:
    """Token combinations that mark bad pages: ``rule_id``, ``tokens``, ``rarest``, ``confidence``, ``support``.

    ``labelled`` has ``page_id``, ``tokens`` and the boolean ``bad``.
    ``support`` is the number of bad pages.  Of tokens that stand in exactly the
    same labelled pages one is used, as their combinations would say the same.
    A token that is a rule by itself is in no combination, which would match
    nothing else.
    """
    rows = stored(labelled.select("page_id", "tokens", "bad"), "labelled_urls")
    each = rows.select("page_id", "bad", F.explode("tokens").alias("token"))
    tokens = stored(each.groupBy("token").agg(
        F.count("*").alias("pages"), F.count_if("bad").alias("bad_pages"),
        F.bit_xor(F.xxhash64("page_id")).alias("which")).where(F.col("bad_pages") >= MIN_PAGES)
        .groupBy("pages", "bad_pages", "which").agg(F.min("token").alias("token"))
        .withColumn("confidence", F.col("bad_pages") / F.col("pages")), "url_tokens")
    alone = F.col("confidence") >= MIN_CONFIDENCE
    single = tokens.where(alone).select(F.xxhash64("token").alias("rule_id"), F.array("token").alias("tokens"),
                                        F.col("bad_pages").alias("support"), F.col("token").alias("rarest"), "confidence")
    tokens = tokens.where(~alone).select("token", "pages")
    used = stored(each.join(broadcast_if_small(tokens), "token").groupBy("page_id", "bad")
                  .agg(F.collect_set("token").alias("tokens")), "used_url_tokens")
    bad = used.where("bad")
    # Half a page less, so that rounding doesn't ask for one more.
    support = min(1.0, (MIN_PAGES - 0.5) / max(1, bad.count()))
    model = FPGrowth(itemsCol="tokens", minSupport=support).fit(bad)
    common = stored(model.freqItemsets.select(F.xxhash64(F.array_sort("items")).alias("rule_id"),
                                              F.col("items").alias("tokens"), F.col("freq").alias("support")),
                    "common_url_tokens")
    rarest = (common.select("rule_id", F.explode("tokens").alias("token")).join(broadcast_if_small(tokens), "token")
              .groupBy("rule_id").agg(F.min_by("token", "pages").alias("rarest")))
    common = stored(common.join(rarest, "rule_id"), "url_combinations")
    others = _covered(used.where("not bad"), common).groupBy("rule_id").agg(F.count("*").alias("others"))
    confidence = F.col("support") / (F.col("support") + F.coalesce("others", F.lit(0)))
    return stored(common.join(others, "rule_id", "left").withColumn("confidence", confidence)
                  .where(F.col("confidence") >= MIN_CONFIDENCE).drop("others").unionByName(single), "url_rules")


def matched_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id`` and the best ``confidence`` of the mined rules whose tokens a page all has."""
    return _covered(pages, rules).groupBy("page_id").agg(F.max("confidence").alias("confidence"))


def judged_urls(pages: DataFrame, labels: DataFrame,
                site_rules: tuple[tuple[str, str, str], ...] = SITE_RULES) -> DataFrame:
    """A verdict for every page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``confidence``.

    ``pages`` needs ``page_id`` (unique long) and ``url``; ``labels`` has
    ``doc_id``, the page's id, and ``quality`` (0 is bad; nulls are ignored).
    The longest fitting site rule decides; a rule fits its host and the
    subdomains if the path starts with the rule's.  Other pages are blocked
    where a mined rule matches.  A null or malformed URL is allowed.
    """
    parts = stored(pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
                   .withColumn("tokens", url_tokens("host", "path")), "urls")
    known = labels.where("quality is not null").select(F.col("doc_id").alias("page_id"),
                                                       (F.col("quality") == 0).alias("bad"))
    mined = matched_pages(parts, mine_rules(parts.join(known, "page_id")))
    ranked = sorted(site_rules, key=lambda r: -len(r[0] + r[1]))
    fits = [((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
            for host, path, _ in ranked]
    chosen = F.coalesce(*[F.when(fit, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")))
                          for fit, (host, path, verdict) in zip(fits, ranked)])
    return (parts.join(mined, "page_id", "left").withColumn("chosen", chosen)
            .select("page_id", "host", "path", F.col("chosen.rule").alias("rule"),
                    F.coalesce("chosen.verdict", F.when(F.col("confidence").isNotNull(), "block")
                               .otherwise("allow")).alias("verdict"), "confidence"))


def pages_judged(spark: SparkSession, base: str) -> DataFrame:
    """A verdict on the URL of all ``pages``."""
    return judged_urls(table(spark, base, "pages"), table(spark, base, "labels"))
