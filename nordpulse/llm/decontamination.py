"""Find benchmark items in documents, also with other numbers, names and units.

Words become templates: numbers, measuring units after a number and names
within a sentence are replaced by typed placeholders.  Windows of eight
template words are hash-joined with those of the benchmark.  Where they meet,
the values behind the placeholders are compared window by window: numbers and
units may change freely, names only to one other name each.  Short items and
those that are mostly values are also searched word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nordpulse.llm.work import SPACE, stored, table
from nordpulse.operators.joins import broadcast_if_small

WINDOW = 8
# Words of a window that must not be placeholders.
MIN_PLAIN = 4
# Windows of an item that a document must share: a run of 13 words has 6.  An
# item with fewer windows may miss one, which its surroundings can change.
MIN_WINDOWS = 6
UNITS = ("mm", "cm", "m", "km", "mg", "g", "kg", "ml", "l", "s", "min", "h", "hours", "hour", "minutes",
         "minute", "seconds", "days", "day", "weeks", "years", "meters", "metres", "miles", "feet", "inches",
         "pounds", "grams", "liters", "litres", "dollars", "euros", "cents", "percent", "degrees")
PLACEHOLDER, NAMED = "<(number|unit|name)>", "<name>"
# A capitalised word that doesn't open a sentence.  The look-behind stands
# after the capital, so that it is tried for capitals only.
NAME = r"\p{Lu}(?<=[^.!?:\s]\s{1,3}\p{Lu})\p{Ll}*(?!\p{L})"
NUMBER = r"[0-9]+(?:[.,:/][0-9]+)*"
UNIT = rf"(<number>\s?)(?:{'|'.join(UNITS)})(?!\p{{L}})"
# Words end at white space; punctuation before it belongs to neither word.
BETWEEN = r"[.,;:!?\"')\]]*" + SPACE


def _words(text: Column) -> Column:
    return F.split(F.btrim(text, F.lit(" \t\n\r\x0b\x0c.,;:!?")), BETWEEN)


def _template(text: Column) -> Column:
    """The template words of a text, as many as it has words."""
    text = F.regexp_replace(F.lower(F.regexp_replace(text, NAME, "<name>")), NUMBER, "<number>")
    return _words(F.when(F.contains(text, F.lit("<number>")), F.regexp_replace(text, UNIT, "$1<unit>"))
                  .otherwise(text))


def _templates(texts: DataFrame, key: str) -> DataFrame:
    """``key``, the ``words`` of each text and their ``template``."""
    text = F.coalesce("text", F.lit(""))
    return texts.select(key, _words(text).alias("words"), _template(text).alias("template"))


def _windows(templates: DataFrame, forms: list[tuple[int, bool]], *keys: str, with_words: bool = False) -> DataFrame:
    """A row for every window: its keys and ``hash``, on request also its words as ``doc_words``.

    ``forms`` are the widths of the windows, each with whether the words
    themselves are hashed and not their template.
    """
    def windows(width: int, literal: bool) -> Column:
        last = F.size("template") - width
        words = F.col("lowered" if literal else "template")
        return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(
            F.xxhash64(F.slice(words, i + 1, width)).alias("hash"),
            *[F.slice("words", i + 1, width).alias("doc_words")] * with_words)))

    if any(literal for _, literal in forms):
        templates = templates.withColumn("lowered", F.transform("words", F.lower))
    found = [windows(*form) for form in forms]
    if len(found) > 1:
        found = [F.flatten(F.array_compact(F.array(*found)))]
    return templates.select(*keys, F.inline(found[0]))


def _item_windows(items: DataFrame) -> DataFrame:
    """The windows by which each item is searched, and how many a copy must share.

    Windows with enough plain words are searched by their template.  Items with
    few of those are searched by the words of all their windows too; an item
    shorter than a window is one window.  A copy has ``own`` windows with the
    item's own values or ``needed`` windows by template.
    """
    width = F.least(F.size("template"), F.lit(WINDOW))
    part = F.slice("template", F.col("at") + 1, WINDOW)
    plain = F.size(F.filter(part, lambda w: ~w.rlike(PLACEHOLDER))) >= MIN_PLAIN
    windows = (items.where(F.exists("words", lambda w: w != "")).withColumn("width", width)
               .withColumn("at", F.explode(F.sequence(F.lit(0), F.size("template") - F.col("width"))))
               .select("item_id", F.col("at").alias("item_at"), "width", plain.alias("plain"),
                       F.xxhash64(part).alias("by_template"),
                       F.xxhash64(F.transform(F.slice("words", F.col("at") + 1, WINDOW), F.lower)).alias("by_words")))
    usable = F.count_if("plain")
    counts = windows.groupBy("item_id").agg(
        (usable <= MIN_WINDOWS).alias("few"),
        F.greatest(F.lit(1), F.least(F.lit(MIN_WINDOWS), F.count("*") - 1)).alias("own"),
        F.greatest(F.lit(1), F.least(F.lit(MIN_WINDOWS), usable - 1),
                   F.least(F.lit(2), F.count("*") - 1)).alias("needed"))
    searched = F.filter(F.array(
        F.struct(F.lit(False).alias("literal"), F.col("by_template").alias("hash"), F.col("plain").alias("used")),
        F.struct(F.lit(True).alias("literal"), F.col("by_words").alias("hash"), F.col("few").alias("used"))),
        lambda s: s["used"])
    return (windows.join(counts, "item_id")
            .select("item_id", "item_at", "width", "own", "needed", F.inline(searched)).drop("used"))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain benchmark items, one row per pair.

    ``docs`` needs ``doc_id`` (unique long) and ``text``; ``benchmark`` needs
    ``item_id`` and ``text``.  Returns ``doc_id``, ``item_id``, ``windows``
    (shared windows of the item) and ``changed`` (whether placeholders hold
    other values than in the item).  Null texts match nothing; repeated items
    count once; empty tables give an empty result.  An item of one or two words
    is found wherever these words stand.
    """
    items = stored(_templates(benchmark.select("item_id", "text").dropDuplicates(["item_id"]), "item_id"), "items")
    wanted = stored(_item_windows(items), "item_windows")
    forms = sorted(map(tuple, wanted.select("width", "literal").distinct().collect())) or [(WINDOW, False)]
    wanted = broadcast_if_small(wanted.drop("width"))

    # The documents that share any window are read again in full.
    texts = docs.select("doc_id", "text")
    hit = stored(_windows(_templates(texts, "doc_id"), forms, "doc_id")
                 .join(wanted, "hash", "left_semi").select("doc_id").distinct(), "hit_documents")
    found = stored(_templates(texts.join(broadcast_if_small(hit), "doc_id"), "doc_id"), "hit_templates")
    placed = (_windows(found, forms, "doc_id", with_words=True).join(wanted, "hash")
              .join(broadcast_if_small(items), "item_id"))

    slots = F.filter(F.transform(F.sequence(F.lit(0), F.lit(WINDOW - 1)), lambda k: F.struct(
        F.get("template", F.col("item_at") + k).alias("kind"),
        F.lower(F.get("words", F.col("item_at") + k)).alias("was"),
        F.lower(F.get("doc_words", k)).alias("now"))),
        lambda slot: slot["kind"].rlike(PLACEHOLDER))
    # Within a window, names and their replacements must pair off one to one.
    names = F.filter("slots", lambda s: s["kind"].contains(NAMED))
    was, now, pairs = (F.size(F.array_distinct(F.transform(names, pick))) for pick in (
        lambda s: s["was"], lambda s: s["now"], lambda s: F.struct(s["was"], s["now"])))
    changed = ~F.col("literal") & F.exists("slots", lambda s: s["was"] != s["now"])
    copy = ["doc_id", "item_id", "own", "needed"]
    return (placed.select(*copy, "item_at", "literal", slots.alias("slots"))
            .withColumn("changed", changed).where(~F.col("changed") | ((was == pairs) & (now == pairs)))
            .groupBy(*copy, "item_at").agg(F.min("changed").alias("changed"), F.min("literal").alias("literal"))
            .groupBy(*copy).agg(F.count("*").cast("int").alias("windows"), F.max("changed").alias("changed"),
                                F.count_if(~F.col("changed")).alias("same"),
                                F.count_if(~F.col("literal")).alias("by_template"))
            .where("same >= own or by_template >= needed").select("doc_id", "item_id", "windows", "changed"))


def documents_with_benchmark_items(spark: SparkSession, base: str) -> DataFrame:
    """The ``documents`` that contain items of ``benchmark``."""
    return benchmark_matches(table(spark, base, "documents"), table(spark, base, "benchmark"))
