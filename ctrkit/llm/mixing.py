"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a row of slots. Slot i stands at the fractional part of i times the golden ratio; the sources' targets, laid end to
end on the unit interval, say whose slot that is. Any stretch of the mix therefore holds the sources in nearly their
target shares. The k-th slot of a source takes the k-th of equal blocks of words, cut from the source's documents
in shuffled order; a source whose target exceeds its size starts again. Only built-in functions are used, no step
holds a source in one task, and everything follows from hashes, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctrkit.llm.batches import saved
from ctrkit.llm.host_rules import WORD
from ctrkit.operators.ordering import positions, sums_before

WEIGHTS = (5, 2, 1)
#: Words of the mix for each word of input, and how often a document may be taken at most.
SHARE = 1.5
REPEATS = 2
BLOCK_WORDS = 4096
GOLDEN = 0.6180339887498949
#: Parts of the unit interval by which slots find their source.
CELLS = 4096
SLOTS_PER_BUCKET = 65536
#: Up to so many places of documents (some 24 bytes each) are sent to every task.
SENT_PLACES = 2_000_000


def sized(docs: DataFrame) -> DataFrame:
    """The documents without text: `row` (unique), `doc_id`, `source`, `size` in words and a hash that shuffles them."""
    size = F.expr(f"CAST(regexp_count(coalesce(text, ''), '{WORD}') AS BIGINT)")
    return docs.select("doc_id", "source", size.alias("size"), F.xxhash64("doc_id", "text").alias("_h")).withColumn(
        "row", F.monotonically_increasing_id())


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   repeats: float = REPEATS) -> DataFrame:
    """One row per source: `idx`, `source`, `source_size`, `weight` and `target` in words.

    Sources are numbered by code point, null last, and take the weights in turn. The mix has `share` times all words,
    split by weight; no target exceeds `repeats` times its source's size, and what is over goes to the others by weight.
    Sources fill up in the order of limit over weight, so sums along that order show which ones do.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    return totals.sparkSession.sql(f"""
        WITH numbered AS (
          SELECT *, row_number() OVER (ORDER BY source ASC NULLS LAST) AS idx FROM {{totals}}),
        weighted AS (
          SELECT *, element_at(array({', '.join(f'{w}D' for w in weights)}), (idx - 1) % {len(weights)} + 1) AS weight,
                 {repeats}D * source_size AS most FROM numbered),
        sums AS (
          SELECT *, {share}D * sum(source_size) OVER () - coalesce(sum(most) OVER (earlier), 0D) AS left_over,
                 sum(weight) OVER () - coalesce(sum(weight) OVER (earlier), 0D) AS weight_left
          FROM weighted
          WINDOW earlier AS (ORDER BY most / weight, idx ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
        levels AS (
          SELECT *, min(CASE WHEN left_over / weight_left < most / weight
                             THEN struct(most / weight AS at, idx, left_over / weight_left AS level) END) OVER () AS open
          FROM sums)
        SELECT idx, source, source_size, weight, least(most, coalesce(weight * open.level, most)) AS target FROM levels""",
        totals=totals)


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The slots of the mix: `slot`, `idx` (source) and `nth`, the slot's rank within its source.

    A source with a target too small to be hit gets one slot at the end.
    """
    spark = targets.sparkSession
    words = targets.agg(F.sum("target")).first()[0] or 0.0
    n_slots = int(-(-words // block_words))
    cells = spark.sql(f"""
        WITH spans AS (
          SELECT idx, coalesce(sum(target) OVER (ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0D)
                        / {max(words, 1.0)}D AS low,
                 sum(target) OVER (ORDER BY idx ROWS UNBOUNDED PRECEDING) / {max(words, 1.0)}D AS high
          FROM {{targets}} WHERE target > 0)
        SELECT idx, low, high, explode(sequence(CAST(floor(low * {CELLS}) AS INT),
                                                CAST(floor(high * {CELLS}) AS INT))) AS cell FROM spans""",
        targets=targets)
    points = spark.range(n_slots).select(F.col("id").alias("slot"), F.expr(f"pmod((id + 1) * {GOLDEN}D, 1D)").alias("at"))
    drawn = points.withColumn("cell", F.floor(F.col("at") * CELLS).cast("int")).join(cells, "cell").where(
        (F.col("at") >= F.col("low")) & (F.col("at") < F.col("high"))).select("slot", "idx")
    ranked = positions(drawn, ["idx"], ["slot"], bucket=F.floor(F.col("slot") / SLOTS_PER_BUCKET), name="nth")
    unseen = targets.where(F.col("target") > 0).join(drawn.select("idx").distinct(), "idx", "left_anti").select(
        (F.col("idx") + n_slots).alias("slot"), "idx", F.lit(0).cast("long").alias("nth"))
    return ranked.select("slot", "idx", "nth").unionByName(unseen)


def mix(sizes: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The pieces of the mix: `slot`, `row`, `pass` (0 for the first time that a row is taken) and `words` taken.

    `sizes` is a saved table from `sized`. Rows without words are never taken.
    """
    slots = saved(schedule(targets, block_words), "mix-slots")
    per_source = slots.groupBy("idx").agg(F.count(F.lit(1)).alias("n_slots"))
    target = F.round("target").cast("long")
    plan = targets.join(per_source, "idx").select(
        "idx", "source", "source_size", target.alias("take"), F.ceil(target / F.col("n_slots")).alias("block"))
    in_source = sizes.where(F.col("size") > 0).join(plan, sizes["source"].eqNullSafe(plan["source"])).select(
        "row", "_h", "size", "idx", "source_size", "take", "block")
    placed = sums_before(in_source, ["idx"], ["_h", "row"], {"size": F.col("size")}, bucket=F.shiftright("_h", 52))
    passes = placed.withColumn("pass", F.explode(F.array(*[F.lit(i) for i in range(REPEATS)]))).withColumn(
        "low", F.col("size_before") + F.col("pass") * F.col("source_size")).withColumn(
        "high", F.least(F.col("low") + F.col("size"), F.col("take"))).where(F.col("low") < F.col("high"))
    block: Column = F.col("block")
    pieces = passes.withColumn("nth", F.explode(F.sequence(
        F.floor(F.col("low") / block), F.floor((F.col("high") - 1) / block)))).select(
        "idx", "nth", "row", "pass", (F.least("high", (F.col("nth") + 1) * block) - F.greatest(
            "low", F.col("nth") * block)).alias("words"))
    return pieces.join(slots, ["idx", "nth"]).select("slot", "row", "pass", "words")


def mixed_words(docs: DataFrame) -> DataFrame:
    """One row per document: its size, its source's size and target, and `taken`, the words that the mix takes of it."""
    sizes = saved(sized(docs), "mix-sizes")
    targets = saved(source_targets(sizes), "mix-targets")
    taken = mix(sizes, targets).groupBy("row").agg(F.sum("words").alias("taken"))
    by_source = targets.withColumnRenamed("source", "_source")
    return sizes.join(taken, "row", "left").join(
        by_source, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as whole documents, in the order of their slots and with the columns of `docs`.

    A document comes once for each time that the mix takes at least half of it, so each source has its target to
    within one document for each pass. Documents without words are left out.
    """
    keyed = saved(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("_row")), "mix-documents")
    size = F.expr(f"CAST(regexp_count(coalesce(doc.text, ''), '{WORD}') AS BIGINT)")
    sizes = saved(keyed.select(F.col("_row").alias("row"), "doc.source", size.alias("size"),
                               F.xxhash64("doc.doc_id", "doc.text").alias("_h")), "mix-sizes")
    targets = saved(source_targets(sizes), "mix-targets")
    taken = mix(sizes, targets).groupBy("row", "pass").agg(F.sum("words").alias("words"), F.min("slot").alias("slot"))
    copies = taken.join(sizes.select("row", "size"), "row").where(2 * F.col("words") >= F.col("size"))
    places = saved(copies.select(F.col("row").alias("_row"), "slot", "pass"), "mix-places")
    # Few places are sent to every task, so that the texts move once only, to their places.
    ordered = keyed.join(F.broadcast(places) if places.count() <= SENT_PLACES else places, "_row")
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ordered.repartitionByRange(tasks, "slot", "_row").sortWithinPartitions("slot", "_row").select("doc.*")
