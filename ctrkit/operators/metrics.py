"""Classification metrics over prediction tables, per group (for instance per model).

Exact AUC pre-aggregates to one row per (group, distinct score), then takes running negative counts with the
bucketed ordering (score bins as order-preserving buckets), so no single task sorts a whole model's scores and a
score shared by a third of the rows is one row. Binned AUC, log loss and confusion counts are plain
aggregations with map-side combine. Undefined metrics are null, never 0 or infinity; a group whose scores are all
null keeps its row, with no rows counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ctrkit.operators.ordering import sums_before

EPS = 1e-15
N_THRESHOLDS = 200
SCORE_BINS = 4096


def _valid(df: DataFrame, score: str) -> DataFrame:
    return df.where(F.col(score).isNotNull())


def _pos(label: str) -> Column:
    return F.col(label) == 1


def _neg(label: str) -> Column:
    return F.col(label) == 0


def _score_counts(label: str, score: str) -> list[Column]:
    """Rows, positives and negatives that have a score. Rows without one count nowhere, but keep their group."""
    scored = F.col(score).isNotNull()
    return [F.count(score).alias("_n"), F.count_if(scored & _pos(label)).alias("_p"), F.count_if(scored & _neg(label)).alias("_q")]


def score_counts(df: DataFrame, group: Sequence[str], label: str = "label", score: str = "score") -> DataFrame:
    """(group..., score, _n, _p, _q): rows, positives and negatives of each distinct score."""
    return df.groupBy(*group, score).agg(*_score_counts(label, score))


def auc_exact(df: DataFrame, group: Sequence[str] = ("model",), label: str = "label", score: str = "score"):
    """(group..., n, auc): share of (positive, negative) pairs ranked correctly, ties counting one half."""
    return auc_from_counts(score_counts(df, group, label, score), group, score)


def auc_from_counts(per: DataFrame, group: Sequence[str], score: str = "score") -> DataFrame:
    """`auc_exact` from the table of `score_counts`."""
    group = list(group)
    s = F.col(score)
    bucket = F.when(s.isNull(), F.lit(-(1 << 45))).when(F.isnan(s), F.lit(1 << 45)).otherwise(
        F.floor(F.least(F.greatest(s, F.lit(-1e9)), F.lit(1e9)) * SCORE_BINS)).cast("long")
    run = sums_before(per, group, [s.asc()], {"neg": F.col("_q")}, bucket=bucket)
    agg = run.groupBy(*group).agg(
        F.sum("_n").alias("n"), F.sum("_p").alias("_ptot"), F.sum("_q").alias("_qtot"),
        F.sum(F.col("_p").cast("double") * (F.col("neg_before") + F.col("_q") * 0.5)).alias("_num"))
    auc = F.when((F.col("_ptot") > 0) & (F.col("_qtot") > 0),
                 F.col("_num") / (F.col("_ptot").cast("double") * F.col("_qtot").cast("double")))
    return agg.select(*group, F.col("n").cast("long"), auc.alias("auc"))


def grouped_auc(df: DataFrame, user: str = "user", label: str = "label", score: str = "score") -> DataFrame:
    """One row: n, users, rated_users, rated_rows, auc, gauc.

    `gauc` is the mean of the users' own exact AUCs, weighted by their rows; only users with both labels are rated. Rows without a
    user count in `n` and `auc` alone. Undefined values are null.
    """
    everyone = auc_exact(df.withColumn("_user", F.lit("")), ["_user"], label, score).select(F.lit(False).alias("own"), "n", "auc")
    own = auc_exact(df.where(F.col(user).isNotNull()), [user], label, score).select(F.lit(True).alias("own"), "n", "auc")
    rated = F.col("own") & F.col("auc").isNotNull()
    rows = F.sum(F.when(rated, F.col("n")))
    return everyone.unionByName(own).agg(
        F.coalesce(F.sum(F.when(~F.col("own"), F.col("n"))), F.lit(0)).alias("n"), F.count_if("own").alias("users"),
        F.count_if(rated).alias("rated_users"), F.coalesce(rows, F.lit(0)).alias("rated_rows"),
        F.max(F.when(~F.col("own"), F.col("auc"))).alias("auc"),
        (F.sum(F.when(rated, F.col("n") * F.col("auc"))) / rows).alias("gauc"))


def threshold_bin(score: Column) -> Column:
    """Number m of thresholds i/199 (i = 1..198) strictly below the clipped score, by exact comparisons."""
    s = F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0))
    k = N_THRESHOLDS - 1
    m0 = F.least(F.greatest(F.ceil(s * k) - 1, F.lit(0)), F.lit(k - 1)).cast("int")
    down = (m0 >= 1) & (s <= m0.cast("double") / k)
    m1 = F.when(down, m0 - 1).otherwise(m0)
    up = (m1 + 1 <= k - 1) & (s > (m1 + 1).cast("double") / k)
    return F.when(up, m1 + 1).otherwise(m1)


def auc_binned(df: DataFrame, group: Sequence[str] = ("model",), label: str = "label", score: str = "score"):
    """(group..., n, auc): trapezoid AUC over thresholds -1e-7, 1/199, ..., 198/199, 1 + 1e-7 of score > t."""
    group = list(group)
    binned = df.groupBy(*group, threshold_bin(F.col(score)).alias("i")).agg(*_score_counts(label, score))
    return _auc_from_bins(binned, group)


def _auc_from_bins(binned: DataFrame, group: list[str]) -> DataFrame:
    """AUC from per-bin counts (group..., i, _n, _p, _q); a table of at most 200 rows per group."""
    totals = binned.groupBy(*group).agg(F.sum("_n").alias("n"), F.sum("_p").alias("_ptot"), F.sum("_q").alias("_qtot"))
    grid = totals.select(*group, "n", "_ptot", "_qtot", F.explode(F.sequence(F.lit(0), F.lit(N_THRESHOLDS - 1))).alias("i"))
    g = grid.join(binned.select(*group, "i", "_p", "_q"), [*group, "i"], "left")
    from_top = Window.partitionBy(*group).orderBy(F.col("i").desc()).rowsBetween(Window.unboundedPreceding, 0)
    g = g.select(*group, "n", "_ptot", "_qtot", "i",
                 F.try_divide(F.coalesce(F.sum("_p").over(from_top), F.lit(0)), F.col("_ptot")).alias("tpr"),
                 F.try_divide(F.coalesce(F.sum("_q").over(from_top), F.lit(0)), F.col("_qtot")).alias("fpr"))
    nxt = Window.partitionBy(*group).orderBy("i")
    g = g.select("*", F.lead("tpr").over(nxt).alias("tpr2"), F.lead("fpr").over(nxt).alias("fpr2"))
    term = (F.col("fpr") - F.col("fpr2")) * (F.col("tpr") + F.col("tpr2")) / 2
    agg = g.where(F.col("i") < N_THRESHOLDS - 1).groupBy(*group).agg(
        F.first("n").alias("n"), F.first("_ptot").alias("_ptot"), F.first("_qtot").alias("_qtot"), F.sum(term).alias("_auc"))
    return agg.select(*group, F.col("n").cast("long"),
                      F.when((F.col("_ptot") > 0) & (F.col("_qtot") > 0), F.col("_auc")).alias("auc"))


def binned_report(df: DataFrame, label: str = "label", score: str = "score") -> dict:
    """`n`, `auc` (binned) and `loss` (log loss) of one table of predictions, in one pass; what leaves Spark are the counts of 199 bins."""
    bins = df.where(F.col(score).isNotNull()).groupBy(threshold_bin(F.col(score)).alias("i")).agg(
        *_score_counts(label, score), F.sum(log_loss_terms(label, score)).alias("_loss")).collect()
    n, positives, negatives = (sum(b[c] for b in bins) for c in ("_n", "_p", "_q"))
    area, above = 0.0, 0
    for b in sorted(bins, key=lambda b: -b["i"]):
        area += b["_q"] * (above + b["_p"] / 2)
        above += b["_p"]
    return {"n": n, "auc": area / positives / negatives if positives and negatives else None,
            "loss": sum(b["_loss"] for b in bins) / n if n else None}


def log_loss_terms(label: str, score: str) -> Column:
    p = F.least(F.greatest(F.col(score), F.lit(EPS)), F.lit(1 - EPS))
    y = F.col(label).cast("double")
    return -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))


def log_loss(df: DataFrame, group: Sequence[str] = ("model",), label: str = "label", score: str = "score"):
    """(group..., n, log_loss): mean binary cross-entropy with p clipped to [1e-15, 1 - 1e-15]."""
    term = F.when(F.col(score).isNotNull(), log_loss_terms(label, score))
    return df.groupBy(*group).agg(F.count(score).cast("long").alias("n"), F.avg(term).alias("log_loss"))


def log_loss_from_counts(per: DataFrame, group: Sequence[str], score: str = "score") -> DataFrame:
    """(group..., log_loss) from the table of `score_counts`, for labels that are all 0 or 1."""
    p = F.least(F.greatest(F.col(score), F.lit(EPS)), F.lit(1 - EPS))
    total = F.sum(-F.col("_p") * F.log(p) - F.col("_q") * F.log(1 - p))
    return per.groupBy(*group).agg(F.try_divide(total, F.sum("_n")).alias("log_loss"))


def _safe_div(a: Column, b: Column) -> Column:
    return F.when(b != 0, a.cast("double") / b.cast("double")).otherwise(F.lit(0.0))


def confusion(df: DataFrame, group: Sequence[str], label: str, score: str, threshold: float, strict: bool):
    pred = F.col(score) > threshold if strict else F.col(score) >= threshold
    y = _pos(label)
    return df.groupBy(*group).agg(
        F.count_if(pred & y).alias("tp"), F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & y).alias("fn"), F.count_if(~pred & ~y).alias("tn"))


def with_scores(c: DataFrame) -> DataFrame:
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    precision = _safe_div(tp, tp + fp)
    recall = _safe_div(tp, tp + fn)
    return c.select("*", _safe_div(tp + tn, tp + fp + fn + tn).alias("accuracy"), precision.alias("precision"),
                    recall.alias("recall"),
                    _safe_div(2 * precision * recall, precision + recall).alias("f1"))


def threshold_metrics(df: DataFrame, group: Sequence[str] = ("model",), label: str = "label",
                      score: str = "score", threshold: float = 0.5) -> DataFrame:
    """Two rows per group: rule 'ge' (score >= t) and 'gt' (score > t), with counts and derived scores."""
    group = list(group)
    y = _pos(label)
    ge = F.col(score) >= threshold
    gt = F.col(score) > threshold
    both = df.groupBy(*group).agg(
        *[F.count_if(c).alias(n) for n, c in (
            ("tp_ge", ge & y), ("fp_ge", ge & ~y), ("fn_ge", ~ge & y), ("tn_ge", ~ge & ~y),
            ("tp_gt", gt & y), ("fp_gt", gt & ~y), ("fn_gt", ~gt & y), ("tn_gt", ~gt & ~y))])
    rows = F.array(*[F.struct(F.lit(r).alias("rule"), *[F.col(f"{x}_{r}").alias(x) for x in ("tp", "fp", "fn", "tn")])
                     for r in ("ge", "gt")])
    long = both.select(*group, F.inline(rows))
    out = with_scores(long)
    return out.select(*group, "rule", *[F.col(x).cast("long") for x in ("tp", "fp", "fn", "tn")],
                      "accuracy", "precision", "recall", "f1")


def mean_batch_loss(df: DataFrame, group: Sequence[str] = ("model",), score: str = "score", loss: str = "loss",
                    batch: str = "batch_id") -> DataFrame:
    """(group..., mean_batch_loss): unweighted mean over batches of each batch's mean non-null loss."""
    per = _valid(df, score).where(F.col(loss).isNotNull()).groupBy(*group, batch).agg(F.avg(loss).alias("_m"))
    return per.groupBy(*group).agg(F.avg("_m").alias("mean_batch_loss"))


def metrics_report(df: DataFrame, group: Sequence[str] = ("model",), label: str = "label", score: str = "score",
                   loss: str = "loss", batch: str = "batch_id") -> DataFrame:
    """One row per group: exact AUC, log loss, accuracy/precision/recall/F1 at >= 0.5, mean batch loss."""
    group = list(group)
    auc = auc_exact(df, group, label, score)
    ll = log_loss(df, group, label, score).drop("n")
    scored = sum(F.col(c) for c in ("tp", "fp", "fn", "tn"))
    thr = threshold_metrics(df, group, label, score).where(F.col("rule") == "ge").select(
        *group, *[F.when(scored > 0, F.col(c)).alias(c) for c in ("accuracy", "precision", "recall", "f1")])
    mbl = mean_batch_loss(df, group, score, loss, batch)
    out = auc.join(ll, group, "left").join(thr, group, "left").join(mbl, group, "left")
    return out.select(*group, "n", "auc", "log_loss", "accuracy", "precision", "recall", "f1", "mean_batch_loss")


def label_counts(df: DataFrame, group: Sequence[str], label: str = "label") -> DataFrame:
    """(group..., rows, label0, label1, other, positive_ratio)."""
    agg = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == 0).alias("label0"),
        F.count_if(F.col(label) == 1).alias("label1"),
        F.count_if(F.col(label).isNull() | ~F.col(label).isin(0, 1)).alias("other"))
    return agg.select(*group, *[F.col(c).cast("long") for c in ("rows", "label0", "label1", "other")],
                      F.when(F.col("rows") > 0, F.col("label1") / F.col("rows")).alias("positive_ratio"))
