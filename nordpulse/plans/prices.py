"""Spot prices: validation, first-fetch dedup, archive views and audits.

The feed re-reads the same hour many times, sometimes with a corrected price,
and backfills arrive in bursts.  The archive keeps, per UTC hour and zone, the
valid fetch with the smallest ``seq``; later corrections are reported, not
applied.  Rows are validated *before* dedup so a null price never hides a
later valid fetch of the same key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nordpulse.functions.text import record_key
from nordpulse.functions.timefmt import PLAIN, parse_utc_plain, parse_wall_clock
from nordpulse.operators.dedup import first_per_key
from nordpulse.schemas import HOME_ZONES
from nordpulse.sources.tables import read_table

# Fields checked in this order; a rejected row lists the failing ones.
CHECKED_FIELDS = ("hour_utc", "hour_dk", "spot_price_dkk", "spot_price_eur")


def _zone_filter(feed: DataFrame, zones: Sequence[str] | None) -> DataFrame:
    if zones is None:
        return feed
    return feed.where(F.col("price_area").isin(list(zones)))


def with_checks(feed: DataFrame) -> DataFrame:
    """Add parsed times and ``reason``: the failing fields joined by ``,`` (null when valid)."""
    utc = parse_utc_plain("hour_utc")
    dk = parse_wall_clock("hour_dk")
    reason = F.concat_ws(
        ",",
        F.when(utc.isNull(), F.lit("hour_utc")),
        F.when(dk.isNull(), F.lit("hour_dk")),
        F.when(F.col("spot_price_dkk").isNull(), F.lit("spot_price_dkk")),
        F.when(F.col("spot_price_eur").isNull(), F.lit("spot_price_eur")),
        F.when(F.col("price_area").isNull(), F.lit("price_area")),
    )
    return (feed.withColumn("hour_utc_ts", utc).withColumn("hour_dk_ts", dk)
            .withColumn("reason", F.when(reason != "", reason)))


def split_valid(feed: DataFrame, zones: Sequence[str] | None = HOME_ZONES
                ) -> tuple[DataFrame, DataFrame]:
    """Zone filter and validation: ``(valid rows, rejected rows with reason)``."""
    checked = with_checks(_zone_filter(feed, zones))
    valid = checked.where(F.col("reason").isNull()).drop("reason")
    rejects = checked.where(F.col("reason").isNotNull()).select(
        "seq", "hour_utc", "price_area", "reason")
    return valid, rejects


def archive_rows(valid: DataFrame) -> DataFrame:
    """First valid fetch per (UTC hour, zone), shaped as an archive row."""
    first = first_per_key(
        valid, ["hour_utc_ts", "price_area"], "seq",
        ["hour_dk_ts", "spot_price_dkk", "spot_price_eur", "fetched_at"])
    # Valid hour texts parse strictly, so the text as given is the formatted instant.
    return first.select(
        F.col("hour_utc_ts").alias("hour_utc"),
        F.col("hour_dk_ts").alias("hour_dk"),
        "price_area",
        F.col("spot_price_dkk").cast("double").alias("spot_price_dkk"),
        F.col("spot_price_eur").cast("double").alias("spot_price_eur"),
        "seq",
        record_key(F.date_format("hour_utc_ts", PLAIN), F.col("price_area")).alias("record_key"),
        "fetched_at",
    )


def price_archive(feed: DataFrame, zones: Sequence[str] | None = HOME_ZONES) -> DataFrame:
    """Deduplicated archive rows of ``zones`` (all areas when ``None``)."""
    valid, _ = split_valid(feed, zones)
    return archive_rows(valid)


ARCHIVE_COLUMNS = ["hour_utc", "hour_dk", "price_area", "spot_price_dkk", "spot_price_eur",
                   "seq", "record_key"]


def home_archive(spark: SparkSession, base: str) -> DataFrame:
    """What the feed puts into the price archive of the two home zones."""
    return price_archive(read_table(spark, base, "price_feed")).select(*ARCHIVE_COLUMNS)


def price_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Home-zone feed rows that fail validation, with the failing fields."""
    feed = read_table(spark, base, "price_feed")
    checked = with_checks(_zone_filter(feed, HOME_ZONES))
    return checked.where(F.col("reason").isNotNull()).select(
        "seq", "hour_utc", "price_area", "reason")


def daily_stats(archive: DataFrame) -> DataFrame:
    """Per area and local delivery day (date of the wall-clock hour): count, min, max, mean."""
    return (archive.withColumn("local_day", F.to_date("hour_dk"))
            .groupBy("price_area", "local_day")
            .agg(F.count(F.lit(1)).alias("n_hours"),
                 F.min("spot_price_eur").alias("min_eur"),
                 F.max("spot_price_eur").alias("max_eur"),
                 F.avg("spot_price_eur").alias("mean_eur")))


def price_daily_stats(spark: SparkSession, base: str) -> DataFrame:
    """Daily price statistics of every area over the local delivery day."""
    return daily_stats(price_archive(read_table(spark, base, "price_feed"), zones=None))


def spread(archive: DataFrame, low: str = "DK1", high: str = "DK2") -> DataFrame:
    """Per UTC hour with both zones archived: their prices and ``high - low``.

    Conditional aggregation on the hour instead of a self-join: one shuffle.
    """
    wide = (archive.where(F.col("price_area").isin(low, high))
            .groupBy("hour_utc")
            .agg(F.max(F.when(F.col("price_area") == low, F.col("spot_price_eur"))).alias("dk1_eur"),
                 F.max(F.when(F.col("price_area") == high, F.col("spot_price_eur"))).alias("dk2_eur")))
    return (wide.where(F.col("dk1_eur").isNotNull() & F.col("dk2_eur").isNotNull())
            .withColumn("spread_eur", F.col("dk2_eur") - F.col("dk1_eur")))


def zone_price_spread(spark: SparkSession, base: str) -> DataFrame:
    """Hourly DK2 minus DK1 price for hours where both zones have an archived price."""
    return spread(home_archive(spark, base))


def monthly_quantiles(archive: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile per area and UTC month.

    ``percentile_approx`` keeps a mergeable sketch per group, so a hot area is
    summarised inside each task; rank error is at most ``n / accuracy``.
    """
    q = F.percentile_approx("spot_price_eur", [0.05, 0.5, 0.95], accuracy)
    return (archive.withColumn("month", F.trunc(F.to_date("hour_utc"), "month"))
            .groupBy("price_area", "month")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("price_area", "month", "n",
                    F.col("_q")[0].alias("p05_eur"), F.col("_q")[1].alias("p50_eur"),
                    F.col("_q")[2].alias("p95_eur")))


def price_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate monthly price percentiles of every area."""
    return monthly_quantiles(price_archive(read_table(spark, base, "price_feed"), zones=None))


def period(feed: DataFrame, start: str, end: str, zones: Sequence[str] = HOME_ZONES) -> DataFrame:
    """Archive rows with ``start <= hour_utc < end`` (UTC text ``yyyy-MM-ddTHH:mm:ss``).

    Valid hour texts have one fixed width, so their text order is time order;
    the text range is applied before dedup and reaches the Parquet scan as a
    pushed filter (row groups outside the period are skipped).
    """
    pruned = feed.where((F.col("hour_utc") >= start) & (F.col("hour_utc") < end))
    rows = price_archive(pruned, zones)
    lo = F.to_timestamp(F.lit(start), PLAIN)
    hi = F.to_timestamp(F.lit(end), PLAIN)
    return rows.where((F.col("hour_utc") >= lo) & (F.col("hour_utc") < hi))


def price_period_window(spark: SparkSession, base: str,
                        start: str = "2024-10-26T00:00:00", end: str = "2024-10-28T00:00:00"
                        ) -> DataFrame:
    """Home-zone archive rows of one half-open UTC period (default: across the end of DST)."""
    rows = period(read_table(spark, base, "price_feed"), start, end)
    return rows.select("hour_utc", "hour_dk", "price_area", "spot_price_dkk", "spot_price_eur", "seq")


def page(archive: DataFrame, offset: int, limit: int) -> DataFrame:
    """Rows ``offset+1 .. offset+limit`` of the archive, newest hour first, then area.

    Rows are counted per day first (one row per day).  Only the days that the
    page overlaps are numbered, each on its own, so a deep page costs no more
    than a shallow one.
    """
    dated = archive.withColumn("_day", F.to_date("hour_utc"))
    later = Window.orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    days = (dated.groupBy("_day").agg(F.count("*").alias("_rows"))
            .withColumn("_start", F.coalesce(F.sum("_rows").over(later), F.lit(0)))
            .where((F.col("_start") < offset + limit) & (F.col("_start") + F.col("_rows") > offset)))
    within = Window.partitionBy("_day").orderBy(F.desc("hour_utc"), "price_area")
    return (dated.join(days.select("_day", "_start"), "_day")
            .withColumn("row_no", (F.col("_start") + F.row_number().over(within)).cast("bigint"))
            .where((F.col("row_no") > offset) & (F.col("row_no") <= offset + limit))
            .drop("_day", "_start"))


def price_page(spark: SparkSession, base: str, offset: int = 100, limit: int = 10_000) -> DataFrame:
    """One page of the archive in the source's order (skip 100 rows, up to 10,000)."""
    rows = page(home_archive(spark, base), offset, limit)
    return rows.select("row_no", "hour_utc", "price_area", "spot_price_dkk", "spot_price_eur")


def corrections(feed: DataFrame) -> DataFrame:
    """Keys whose repeated fetches disagree on price.

    Two aggregation levels: first per (key, price pair), then per key, so
    both combine inside tasks and no key's fetches are gathered in one place.
    """
    valid = feed.where(F.col("hour_utc").isNotNull() & F.col("hour_dk").isNotNull()
                       & F.col("price_area").isNotNull() & F.col("spot_price_dkk").isNotNull()
                       & F.col("spot_price_eur").isNotNull())
    versions = (valid.groupBy("hour_utc", "price_area", "spot_price_dkk", "spot_price_eur")
                .agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("lo"), F.max("seq").alias("hi")))
    eur = F.col("spot_price_eur").cast("double")
    per_key = (versions.groupBy("hour_utc", "price_area")
               .agg(F.sum("n").alias("n_fetches"), F.count(F.lit(1)).alias("n_versions"),
                    F.min_by(eur, "lo").alias("first_eur"), F.max_by(eur, "hi").alias("last_eur"),
                    (F.max(eur) - F.min(eur)).alias("max_abs_change")))
    return per_key.where(F.col("n_versions") >= 2)


def price_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Hour-zone keys whose fetches disagree, with kept and latest price."""
    return corrections(read_table(spark, base, "price_feed"))


def daily_ingest_counts(feed: DataFrame, zones: Sequence[str] = HOME_ZONES) -> DataFrame:
    """Per UTC fetch day: new keys, repeats, rejects and rows of other zones.

    New rows are the archive's winners counted on their own fetch day; repeats
    are the remaining valid rows.  Both come from aggregates, so the feed is
    never joined back to its own winners.
    """
    home = F.col("price_area").isin(list(zones))
    checked = with_checks(feed).withColumn("fetch_day", F.to_date("fetched_at"))
    totals = (checked.groupBy("fetch_day")
              .agg(F.count(F.lit(1)).alias("n_total"),
                   F.count_if(~home | F.col("price_area").isNull()).alias("n_other_zone"),
                   F.count_if(home & F.col("reason").isNotNull()).alias("n_rejected"),
                   F.count_if(home & F.col("reason").isNull()).alias("n_valid")))
    winners = archive_rows(checked.where(home & F.col("reason").isNull()).drop("reason"))
    new = (winners.groupBy(F.to_date("fetched_at").alias("fetch_day"))
           .agg(F.count(F.lit(1)).alias("n_new")))
    out = totals.join(new, "fetch_day", "left").fillna(0, ["n_new"])
    return out.select("fetch_day", "n_total", "n_new",
                      (F.col("n_valid") - F.col("n_new")).alias("n_repeat"),
                      "n_rejected", "n_other_zone")


def ingest_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per fetch day, how many feed rows were new keys, repeats, rejects or other zones."""
    return daily_ingest_counts(read_table(spark, base, "price_feed"))


def unpublished_keys(archive: DataFrame, messages: DataFrame, topic: str = "spot_price") -> DataFrame:
    """Archive keys whose record key never appears as a message key on ``topic``."""
    published = (messages.where((F.col("topic") == topic) & F.col("msg_key").isNotNull())
                 .select(F.col("msg_key").alias("record_key")))
    return archive.join(published, "record_key", "left_anti")


def unpublished_price_keys(spark: SparkSession, base: str) -> DataFrame:
    """Archive price keys absent from the landed spot_price messages."""
    keys = unpublished_keys(home_archive(spark, base),
                            read_table(spark, base, "raw_messages"))
    return keys.select("record_key", "hour_utc", "price_area")


def version_history(feed: DataFrame) -> DataFrame:
    """Every version of each hourly price with the span in which it was the known one.

    Fetches are followed in ``seq`` order; a version begins where either price
    differs from the fetch before.  All steps use the same keys, so the fetches
    are shuffled once.
    """
    key = ["hour_utc", "price_area"]
    fetches = split_valid(feed, zones=None)[0].select(
        F.col("hour_utc_ts").alias("hour_utc"), "price_area", "seq", "fetched_at",
        *[F.col(c).cast("double").alias(c) for c in ("spot_price_dkk", "spot_price_eur")])
    in_order = Window.partitionBy(*key).orderBy("seq")
    price = F.struct("spot_price_dkk", "spot_price_eur")
    begins = ~price.eqNullSafe(F.lag(price).over(in_order))
    versions = (fetches.withColumn("_begins", begins.cast("int"))
                .withColumn("version_no", F.sum("_begins").over(in_order).cast("int"))
                .groupBy(*key, "version_no")
                .agg(*[F.min_by(c, "seq").alias(c) for c in ("spot_price_dkk", "spot_price_eur")],
                     F.min("seq").alias("first_seq"), F.min_by("fetched_at", "seq").alias("known_from"),
                     F.count("*").alias("n_fetches")))
    next_from = F.lead("known_from").over(Window.partitionBy(*key).orderBy("version_no"))
    return versions.select(*key, "version_no", "spot_price_dkk", "spot_price_eur", "first_seq",
                           "known_from", next_from.alias("known_to"), "n_fetches")


def price_version_history(spark: SparkSession, base: str) -> DataFrame:
    """What was known about every hourly price, and when."""
    return version_history(read_table(spark, base, "price_feed"))


def gap_requests(archive: DataFrame, zones: Sequence[str] = HOME_ZONES, days: int = 7) -> DataFrame:
    """Requests that fetch the hours missing in each zone's archive.

    The range runs from the first to the last hour that any zone covers.  A gap
    is cut into requests of ``days`` days, counted back from its end.
    """
    hour, longest = 3600, days * 86_400
    covered = (archive.where(F.col("price_area").isin(list(zones)))
               .select("price_area", F.unix_timestamp(F.date_trunc("hour", "hour_utc")).alias("at"))
               .distinct())
    # The hours just outside the range bound the gaps at its ends.
    bounds = (covered.agg((F.min("at") - hour).alias("low"), (F.max("at") + hour).alias("high"))
              .where("low is not null")
              .select(F.explode(F.array(*map(F.lit, zones))).alias("price_area"), "low", "high")
              .select("price_area", F.explode(F.array("low", "high")).alias("at")))
    following = F.lead("at").over(Window.partitionBy("price_area").orderBy("at"))
    gaps = (covered.unionByName(bounds).withColumn("end", following)
            .withColumn("start", F.col("at") + hour).where("end > start"))
    request = gaps.withColumn("_back", F.explode(F.sequence(
        F.lit(0), F.ceil((F.col("end") - F.col("start")) / longest).cast("int") - 1)))
    last = F.col("end") - F.col("_back") * longest
    first = F.greatest(F.col("start"), last - longest)
    return request.select(
        "price_area", F.timestamp_seconds(first).alias("request_start"),
        F.timestamp_seconds(last).alias("request_end"), ((last - first) / hour).cast("long").alias("n_hours"),
        F.timestamp_seconds("start").alias("gap_start"), F.timestamp_seconds("end").alias("gap_end"))


def price_gap_requests(spark: SparkSession, base: str) -> DataFrame:
    """The requests that would fill the gaps of the home zones' price archive."""
    return gap_requests(home_archive(spark, base))
