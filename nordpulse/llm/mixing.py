"""Mix sources to target weights with a low-discrepancy schedule.

Each source is a line of words: its documents in shuffled order, cut into
blocks of equal length.  The mix is a sequence of slots, each for one block.
Golden-ratio points through the sources' cumulative numbers of slots give every
slot its source, so each stretch of the mix has the wanted proportions.  The n-th
slot of a source takes its n-th block, and starts over when the line ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from nordpulse.llm.work import SPACE, running_total, shuffled_order, stored, table
from nordpulse.operators.joins import broadcast_if_small

# No document is taken more often than this.
MAX_EPOCHS = 3
WEIGHTS = (1, 2, 3)
# Slots are whole blocks.  A source's target is at least SOURCE_SLOTS blocks (or
# single words), so that also a tiny source beside huge ones comes near it.
SOURCE_SLOTS, MAX_BLOCK = 1000, 2048
# Golden-ratio points as 31-bit fractions; the step is odd, so none repeats early.
POINTS, GOLDEN_STEP = 2**31, 1_327_217_885
# Cells of the unit interval in which slots look up their source.
CELLS = 1024


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Target words per source: ``source``, ``source_no``, ``source_size``, ``target``, ``block_words``.

    ``sizes`` has ``source`` and ``size`` per document.  Sources in code point
    order, null last, take the weights in turn and share the words of all.  A
    target stops at ``max_epochs`` times the source's size; what exceeds that
    is shared by the others by weight.  Works on one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_no", F.row_number().over(by_name) - 1)
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                  F.col("source_no") % len(weights) + 1))
               .withColumn("limit", F.col("source_size") * max_epochs))
    # Sources fill up in the order of limit / weight.  While k are full, one
    # unit of weight gets what the others leave, divided by their weights.
    fill = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    after = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.sum("limit").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = (F.sum("source_size").over(everything) - before) / F.sum("weight").over(after)
    rows = sources.withColumn("level", F.when(level * F.col("weight") <= F.col("limit"), level))
    unit = F.first("level", ignorenulls=True).over(everything)
    target = F.least(F.col("limit").cast("double"), unit * F.col("weight"))
    block = F.greatest(F.lit(1), F.least(F.lit(MAX_BLOCK), (target / SOURCE_SLOTS).cast("long")))
    return rows.select("source", "source_no", "source_size", target.alias("target"), block.alias("block_words"))


def schedule(targets: DataFrame) -> DataFrame:
    """The source of every slot: ``slot``, ``source_no``.

    ``targets`` is the result of :func:`source_targets`.
    """
    running = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = targets.select("source_no", F.round(F.col("target") / F.col("block_words")).cast("long").alias("slots"))
    count = shares.agg(F.sum("slots")).first()[0] or 0
    high = F.round(F.sum("slots").over(running) / max(count, 1) * POINTS).cast("long")
    cells = (shares.withColumn("high", high)
             .withColumn("low", F.lag("high", 1, 0).over(Window.orderBy("source_no")))
             .where("low < high")
             .withColumn("cell", F.explode(F.expr(
                 f"sequence(low div {POINTS // CELLS}, (high - 1) div {POINTS // CELLS})"))))
    return (targets.sparkSession.range(count).withColumnRenamed("id", "slot")
            .withColumn("point", F.col("slot") % POINTS * GOLDEN_STEP % POINTS)
            .withColumn("cell", F.expr(f"point div {POINTS // CELLS}"))
            .join(broadcast_if_small(cells.select("cell", "low", "high", "source_no")), "cell")
            .where("point >= low and point < high").select("slot", "source_no"))


def mix(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The mix of all sources, the documents' sizes and the sources' targets.

    ``docs`` needs ``doc_id`` (unique long), ``text`` and ``source``.  The mix
    has one row for each part of a document in a slot: ``slot``, ``epoch``,
    ``doc_id``, ``first_word`` and ``n_words``.  Null texts and texts without
    words have size 0 and are never taken.  Reruns give the same mix.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(SPACE.replace("[", "[^", 1)))
    sizes = stored(docs.select("doc_id", "source", words.cast("long").alias("size"),
                               shuffled_order("doc_id").alias("position")), "sizes")
    targets = stored(source_targets(sizes), "targets")
    known = targets.select(F.col("source").alias("name"), "source_no", "block_words")
    lines = stored(sizes.where("size > 0").join(
        broadcast_if_small(known), F.col("source").eqNullSafe(F.col("name")))
        .select("doc_id", "source_no", "block_words", "size", "position"), "lines")
    parts = (running_total(lines, "source_no", "position", F.col("size"), "start", "doc_id")
             .withColumn("block", F.explode(F.expr(
                 "sequence(start div block_words, (start + size - 1) div block_words)")))
             .withColumn("begin", F.greatest("start", F.col("block") * F.col("block_words")))
             .withColumn("end", F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * F.col("block_words")))
             .select("source_no", "block", "doc_id", (F.col("begin") - F.col("start")).alias("first_word"),
                     (F.col("end") - F.col("begin")).alias("n_words")))
    slots = stored(schedule(targets), "slots")
    count = max(slots.count(), 1)
    ranked = running_total(slots.withColumn("position", F.col("slot") * ((2**63 - 1) // count)),
                           "source_no", "position", F.lit(1), "rank", "slot")
    blocks = F.expr("(source_size + block_words - 1) div block_words")
    slots = (ranked.join(broadcast_if_small(targets.select("source_no", blocks.alias("blocks"))), "source_no")
             .select("slot", "source_no", F.expr("rank % blocks").alias("block"),
                     F.expr("rank div blocks").alias("epoch"))
             .where(F.col("epoch") < MAX_EPOCHS))
    mixed = slots.join(parts, ["source_no", "block"]).select("slot", "epoch", "doc_id", "first_word", "n_words")
    return mixed, sizes, targets


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``.

    A document comes once for each time it is taken.  Where the mix ends within
    a document, its first words are kept, joined by single spaces.
    """
    mixed, sizes, _ = mix(docs)
    taken = (mixed.groupBy("doc_id", "epoch").agg(F.sum("n_words").alias("_taken"))
             .join(sizes.select("doc_id", "size"), "doc_id")
             .select("doc_id", "_taken", (F.col("_taken") == F.col("size")).alias("_whole")))
    words = F.split(F.regexp_replace("text", f"^{SPACE}", ""), SPACE)
    cut = F.when(F.col("_whole"), F.col("text")).otherwise(
        F.array_join(F.slice(words, F.lit(1), F.col("_taken").cast("int")), " "))
    rows = docs.join(taken, "doc_id").withColumn("text", cut)
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(*docs.columns)


def documents_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words the mix takes from each of the ``documents``, beside sizes and targets."""
    mixed, sizes, targets = mix(table(spark, base, "documents"))
    taken = mixed.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    known = targets.select(F.col("source").alias("name"), "source_size", "target")
    return (sizes.join(taken, "doc_id", "left")
            .join(broadcast_if_small(known), F.col("source").eqNullSafe(F.col("name")))
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))
