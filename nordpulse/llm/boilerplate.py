"""Drop lines that many of a site's pages share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nordpulse.llm.url_rules import url_host
from nordpulse.llm.work import stored, table

# A line is boilerplate when more than this share of the site's different pages
# have it, and at least this many pages.
MAX_SHARE, MIN_PAGES = 0.1, 5
# The same for lines of at least LONG_WORDS words, which hardly repeat by chance.
LONG_WORDS, LONG_SHARE, LONG_PAGES = 3, 0.001, 3
IS_LONG = rf"(?:\S+\s+){{{LONG_WORDS - 1}}}\S"
# Parts of a page that nobody reads, and tags that begin or end a line.
HIDDEN = r"(?is)<(script|style|head)\b.*?</\1\s*>|<!--.*?-->"
BLOCK = (r"(?i)</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|"
         r"ol|option|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>")


def _line_key(line: Column) -> Column:
    """Lines are compared without surrounding blanks."""
    return F.xxhash64(F.trim(line))


def without_boilerplate(pages: DataFrame, page: str, site: str, text: str = "text",
                        max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES,
                        long_share: float = LONG_SHARE, long_pages: int = LONG_PAGES) -> DataFrame:
    """The text of every page without the boilerplate lines of its site.

    Returns ``page``, ``site``, ``n_lines``, ``n_dropped`` and ``text``.  Pages
    without a site form one site.  Pages with the same text count as one, so that
    copies of a page keep their lines.  Blank lines stay; a null text stays null
    and counts as a page.
    """
    rows = pages.select(F.col(page).alias("_page"), F.col(site).alias("_site"), F.col(text).alias("_text"),
                        F.xxhash64(text).alias("_copy"))
    split = F.split("_text", "\n")
    keys = F.array_distinct(F.transform(F.filter(split, lambda x: F.trim(x) != ""), lambda x: F.struct(
        _line_key(x).alias("_line"), x.rlike(IS_LONG).alias("_long"))))
    known = stored(rows.select("_page", "_site", "_copy", keys.alias("_keys")), "page_lines")
    totals = known.groupBy(F.col("_site").alias("_of")).agg(F.count_distinct("_copy").alias("_pages"))
    lines = known.select("_page", "_site", "_copy", F.inline("_keys"))
    common = stored(
        lines.groupBy("_site", "_line", "_long").agg(F.count_distinct("_copy").alias("_count"))
        .where(F.col("_count") >= F.when(F.col("_long"), long_pages).otherwise(min_pages))
        .join(totals, F.col("_site").eqNullSafe(F.col("_of")))
        .where(F.col("_count") > F.col("_pages") * F.when(F.col("_long"), long_share).otherwise(max_share))
        .select("_of", F.col("_line").alias("_common")), "boilerplate_lines")
    # Stored tables have a known size, by which Spark chooses how to join them.
    dropped = stored(
        lines.join(common, F.col("_site").eqNullSafe(F.col("_of")) & (F.col("_line") == F.col("_common")))
        .groupBy(F.col("_page").alias("_on"), F.col("_copy").alias("_same")).agg(F.collect_set("_line").alias("_dropped")),
        "dropped_lines")
    kept = F.filter("_lines", lambda x: ~F.array_contains("_dropped", _line_key(x)))
    return (rows.join(dropped, F.col("_page").eqNullSafe(F.col("_on")) & (F.col("_copy") == F.col("_same")), "left")
            .withColumn("_lines", split)
            .withColumn("_kept", F.when(F.col("_dropped").isNull(), F.col("_lines")).otherwise(kept))
            .select(F.col("_page").alias(page), F.col("_site").alias(site),
                    F.coalesce(F.size("_lines"), F.lit(0)).alias("n_lines"),
                    F.coalesce(F.size("_lines") - F.size("_kept"), F.lit(0)).alias("n_dropped"),
                    F.array_join("_kept", "\n").alias("text")))


def page_text(html: str) -> Column:
    """The text of an HTML page, with a line for every block of it.

    Scripts, styles and comments are left out; character references stay.
    """
    blocks = F.regexp_replace(F.regexp_replace(html, HIDDEN, ""), BLOCK, "\n")
    return F.btrim(F.regexp_replace(F.regexp_replace(blocks, "<[^>]*>", ""), r"\n\s+", "\n"), F.lit("\n"))


def pages_without_boilerplate(spark: SparkSession, base: str) -> DataFrame:
    """The text of all ``pages`` without the lines that their host repeats."""
    pages = table(spark, base, "pages").select("page_id", url_host("url").alias("host"), page_text("html").alias("text"))
    return without_boilerplate(pages, "page_id", "host")
