"""A stored vocabulary that grows with its log: new values get new ids, and no id ever changes.

Each step reads one part of the log (a day, say) and the counts that the step before it wrote. A value gets an id in the step in which
its count reaches the minimum, so the counts alone tell which values are new and no join with the vocabulary is needed.

A step writes its counts and its new values to a folder of its own. Only then is it entered in the table `steps`, so
a step that was stopped half-way leaves nothing that a later one would read.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrkit.operators.ordering import positions
from ctrkit.operators.vocab import fit_vocabulary, value_counts
from ctrkit.spec import LayoutPolicy

KEY = ["field_pos", "field", "value"]


def steps(spark: SparkSession, store: str) -> list[dict]:
    """The finished steps in order, one small row each: `step` (empty for the start), `folder`, `next_id` and `min_count`."""
    try:
        rows = spark.read.parquet(f"{store}/steps").collect()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [r.asDict() for r in sorted(rows, key=lambda r: r["step"])]


def _stored(counts: DataFrame, path: str) -> DataFrame:
    counts.write.parquet(path)
    return counts.sparkSession.read.parquet(path)


def _finish(counts: DataFrame, added: DataFrame, store: str, step: str, next_id: int, min_count: int, folder: str) -> None:
    spark = counts.sparkSession
    added.select(*KEY, "feature_id", F.lit(step or None).cast("string").alias("added")).write.parquet(f"{store}/{folder}/added")
    spark.createDataFrame([(step, folder, next_id, min_count)], "step string, folder string, next_id long, min_count int").coalesce(
        1).write.mode("append").parquet(f"{store}/steps")


def start(rows: DataFrame, fields: Sequence[str], policy: LayoutPolicy, store: str) -> None:
    """Fit the vocabulary that the store begins with, and keep the counts of all values, rare ones included."""
    if policy.strict or policy.per_field_min or policy.missing_values:
        raise ValueError("a growing vocabulary takes one minimum count for all fields, and nulls as its only missing values")
    if steps(rows.sparkSession, store):
        raise ValueError(f"a vocabulary has been started at {store}")
    folder = f"start-{uuid.uuid4().hex[:12]}"
    vocab, layout = fit_vocabulary(rows, fields, policy)
    space = layout.agg(F.max("feature_space")).first()[0]
    counts = _stored(value_counts(rows, fields, include_missing=False), f"{store}/{folder}/counts")
    _finish(counts, vocab, store, "", space, policy.min_count, folder)


def add(rows: DataFrame, fields: Sequence[str], step: str, store: str) -> None:
    """Count `rows` in, and give the next free ids to values that now occur often enough: by field, then count descending, then value.

    Steps come in the text order of their names; one that isn't after the last is an error, since its rows may have been counted.
    """
    spark = rows.sparkSession
    done = steps(spark, store)
    if not done:
        raise ValueError(f"no vocabulary at {store}: start one first")
    last = done[-1]
    if step <= last["step"]:
        raise ValueError(f"step {step!r} doesn't follow {last['step']!r}")
    folder = f"step-{uuid.uuid4().hex[:12]}"
    before = spark.read.parquet(f"{store}/{last['folder']}/counts").select(*KEY, "cnt", F.col("cnt").alias("old"))
    today = value_counts(rows, fields, include_missing=False).select(*KEY, "cnt", F.lit(0).cast("long").alias("old"))
    both = before.unionByName(today).groupBy(*KEY).agg(F.sum("cnt").alias("cnt"), F.sum("old").alias("old"))
    counts = _stored(both, f"{store}/{folder}/counts")
    least = last["min_count"]
    new = counts.where((F.col("cnt") >= least) & (F.col("old") < least))
    n_new = new.count()
    placed = positions(new, [], [F.col("field_pos").asc(), F.col("cnt").desc(), F.col("value").asc()])
    _finish(counts, placed.withColumn("feature_id", F.col("pos") + last["next_id"]), store, step, last["next_id"] + n_new, least, folder)


def vocabulary(spark: SparkSession, store: str) -> DataFrame:
    """`field_pos`, `field`, `value`, `feature_id`, `added` (the step, null for the start) and `cnt` over all rows so far."""
    done = steps(spark, store)
    if not done:
        raise ValueError(f"no vocabulary at {store}: start one first")
    ids = spark.read.parquet(*[f"{store}/{s['folder']}/added" for s in done])
    counts = spark.read.parquet(f"{store}/{done[-1]['folder']}/counts").select(*KEY, "cnt")
    return ids.join(counts, KEY)
