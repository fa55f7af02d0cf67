"""Training jobs: click models fitted fold by fold, with early stopping, compared, repeated and cross-validated.

Models are those of `operators.networks`. Fold 1 is for testing, fold 2 for validation, and folds 3 to 10 train, one step each, three times
over (`FitConfig`). Every job prepares the log once and keeps the weights of all steps under its output folder, so a
model can be restored; `<name>/model` is the one that the job chose, in the form that the scoring jobs read.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrkit.operators import features as feat
from ctrkit.operators import metrics, networks
from ctrkit.operators import training as T
from ctrkit.operators import weights as W
from ctrkit.operators.history import run_summary
from ctrkit.operators.split import role_rows
from ctrkit.plans import display, models
from ctrkit.plans.common import output_dir, write_read

N_DISPLAY = display.N_NUM + display.N_CAT
#: Models of a cross-validation that are trained at the same time: their steps are short, so one alone leaves a cluster idle.
MODELS_AT_ONCE = 4
#: A metric is better only if it is higher by more than rounding makes it.
ROUNDING = 1e-12
HISTORY = ("step int, epoch int, fold int, train_loss double, val_loss double, val_auc double, best_val_auc double, wait int, "
           "restored boolean")


def display_models() -> dict[str, networks.Network]:
    """The models that are trained on the display log, by name."""
    return {"wide": networks.wide(), "fm": networks.pairwise(), "deep_fm": networks.deep(N_DISPLAY)}


class Examples(NamedTuple):
    """Prepared examples with labels 0 and 1, and the number of feature ids."""
    rows: DataFrame
    feature_space: int

    def role(self, name: str) -> DataFrame:
        return role_rows(self.rows, name)


def display_examples(spark: SparkSession, data_dir: str, out_dir: str) -> Examples:
    rows = display.prepare_display_log(spark, data_dir, f"{out_dir}/prepared")
    # Display labels are counts; a click is any positive count.
    rows = rows.select("row_id", "feat_index", F.col("feat_value_scaled").alias("feat_value"),
                       (F.col("label") > 0).cast("int").alias("label"), "fold")
    return Examples(rows, models._feature_space(spark, f"{out_dir}/prepared/layout"))


def save_network(step: T.Step, spark: SparkSession, path: str) -> None:
    """A step's weights as a stored model: `linear`, `embedding` and the network's dense tables."""
    state = spark.read.schema(T.STATE_SCHEMA).parquet(step.path).where(F.col("name") != T.LOSS)
    features = state.where(F.col("name") == T.FEATURES)
    tables = [features.select(F.lit("linear").alias("name"), "row", F.slice("vec", 1, 1).alias("vec"))]
    if step.weights.network.factors:
        tables.append(features.select(F.lit("embedding").alias("name"), "row", F.slice("vec", 2, step.weights.network.factors).alias("vec")))
    stored = state.where(F.col("name") != T.FEATURES).select("name", "row", "vec")
    for table in tables:
        stored = stored.unionByName(table)
    W.save_model(stored.withColumn("trainable", F.lit(True)), {"step": step.step, "embedding_width": step.weights.network.factors}, path)


def early_stopping(ex: Examples, network: networks.Network, out_dir: str, cfg: T.FitConfig = T.FitConfig(),
                   patience: int = 3) -> tuple[list[tuple], T.Step | None]:
    """Train with a check on fold 2 after every step, until `patience` checks in a row bring no better AUC.

    Returns a row of `HISTORY` for each step, and the best step, whose weights are kept as `<out_dir>/model`. An undefined AUC counts
    as 0. Without training examples there is no step. A network that normalises over its examples uses the statistics of the last fold here.
    """
    validation = ex.role("validation")
    rows, best, best_auc = [], None, -math.inf
    for step in T.steps(ex.rows, network, ex.feature_space, f"{out_dir}/steps", cfg):
        step.weights.with_means(ex.rows.where(F.col("fold") == step.fold), step.size, network.norm_passes)
        found = T.evaluate(validation, step.weights)
        if (found["auc"] or 0.0) > best_auc + ROUNDING:
            best, best_auc = step, found["auc"] or 0.0
        wait = step.step - best.step
        rows.append((step.step, step.epoch, step.fold, step.loss, found["loss"], found["auc"], best_auc, wait))
        if wait >= patience:
            break
    if best is not None:
        save_network(best, ex.rows.sparkSession, f"{out_dir}/model")
    return [(*r, r[0] == best.step) for r in rows], best


def train_history_view(spark: SparkSession, data_dir: str, out_dir: str | None = None, cfg: T.FitConfig = T.FitConfig()) -> DataFrame:
    """Every step of a factorisation machine's training with its check on fold 2, up to the stop; `restored` marks the step whose weights
    are kept."""
    out_dir = output_dir(spark, "train_history", out_dir)
    rows, _ = early_stopping(display_examples(spark, data_dir, out_dir), networks.pairwise(), out_dir, cfg)
    return write_read(spark.createDataFrame(rows, HISTORY), f"{out_dir}/history")


def fit_early_stopping(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 0) -> DataFrame:
    """The history of training with early stopping, with the test metrics of the restored weights on each row."""
    out_dir = output_dir(spark, "fit_early_stopping", out_dir)
    ex = display_examples(spark, data_dir, out_dir)
    rows, best = early_stopping(ex, networks.pairwise(), out_dir, T.FitConfig(seed=seed))
    test = T.evaluate(ex.role("test"), best.weights) if best else {}
    return spark.createDataFrame([(*r, test["auc"], test["loss"]) for r in rows], HISTORY + ", test_auc double, test_loss double")


def fit_model(spark: SparkSession, data_dir: str, out_dir: str | None = None, cfg: T.FitConfig = T.FitConfig(),
              names: Sequence[str] = ("wide", "fm")) -> DataFrame:
    """Train click models on folds 3 to 10 without stopping early. One row per model, pass and held-out part: n, binned AUC and log loss.
    The last weights are kept as `<model>/model`."""
    out_dir = output_dir(spark, "fit_model", out_dir)
    known = display_models()
    if unknown := set(names) - set(known):
        raise ValueError(f"unknown models {sorted(unknown)}; expected some of {list(known)}")
    ex = display_examples(spark, data_dir, out_dir)
    rows = []
    for name in names:
        last: dict[int, T.Step] = {}
        for step in T.steps(ex.rows, known[name], ex.feature_space, f"{out_dir}/{name}/steps", cfg):
            last[step.epoch] = step
        for epoch, step in last.items():
            for part in ("validation", "test"):
                found = T.evaluate(ex.role(part), step.weights)
                rows.append((name, epoch, part, found["n"], found["auc"], found["loss"]))
        if last:
            save_network(last[max(last)], spark, f"{out_dir}/{name}/model")
    return spark.createDataFrame(rows, "model string, epoch int, split string, n bigint, auc double, loss double")


def places(scores: Sequence[float | None]) -> list[int | None]:
    """Each score's place from the highest, equals sharing one; none for an undefined score."""
    return [None if s is None else 1 + sum(other is not None and other > s + ROUNDING for other in scores) for s in scores]


def compare(ex: Examples, candidates: Mapping[str, networks.Network], out_dir: str, cfg: T.FitConfig = T.FitConfig()) -> DataFrame:
    """Train each model from fresh weights with early stopping and rank them by their AUC on fold 1."""
    rows = []
    for name, network in candidates.items():
        history, best = early_stopping(ex, network, f"{out_dir}/{name}", cfg)
        test = T.evaluate(ex.role("test"), best.weights) if best else {"n": ex.role("test").count(), "auc": None, "loss": None}
        rows.append((name, test["n"], len(history), best and best.step, test["auc"], test["loss"]))
    ranked = [(*row, place) for row, place in zip(rows, places([r[4] for r in rows]))]
    return ex.rows.sparkSession.createDataFrame(
        ranked, "model string, n bigint, steps int, best_step int, test_auc double, test_loss double, place int")


def compare_models(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The wide model, the factorisation machine and the deep one on the same folds, each with early stopping, ranked by test AUC."""
    out_dir = output_dir(spark, "compare_models", out_dir)
    found = compare(display_examples(spark, data_dir, out_dir), display_models(), out_dir)
    return write_read(found, f"{out_dir}/comparison")


def repeated_runs(ex: Examples, candidates: Mapping[str, networks.Network], out_dir: str, n_runs: int) -> DataFrame:
    """Train and test each model `n_runs` times in a single pass, from other starting weights each time.

    A run whose loss isn't a number has diverged: it is kept with null metrics and left out of the summary. Any other error ends the job,
    and so do runs that all diverge.
    """
    rows = []
    for name, network in candidates.items():
        for run in range(n_runs):
            _, best = early_stopping(ex, network, f"{out_dir}/{name}/run={run}", T.FitConfig(passes=1, seed=run))
            test = T.evaluate(ex.role("test"), best.weights) if best else {"auc": None, "loss": None}
            diverged = test["loss"] is None or not math.isfinite(test["loss"])
            rows.append((len(rows), name, *((None, None) if diverged else (test["auc"], test["loss"]))))
        if all(r[3] is None for r in rows if r[1] == name):
            raise RuntimeError(f"all {n_runs} runs of {name} diverged or had no test rows")
    return write_read(ex.rows.sparkSession.createDataFrame(rows, "run_id bigint, model string, test_auc double, test_loss double"),
                      f"{out_dir}/results")


def run_experiments(spark: SparkSession, data_dir: str, out_dir: str | None = None, n_runs: int = 2) -> DataFrame:
    """Repeat training and testing of every model on the same folds and summarise mean and spread of AUC and loss."""
    out_dir = output_dir(spark, "run_experiments", out_dir)
    return run_summary(repeated_runs(display_examples(spark, data_dir, out_dir), display_models(), out_dir, n_runs))


def train_and_evaluate(spark: SparkSession, data_dir: str, out_dir: str | None = None, n_runs: int = 2) -> DataFrame:
    """Whole run from the raw log: prepare folds, train a factorisation machine with early stopping, test, repeat; per-run results with
    the summary's mean and spread on every row."""
    out_dir = output_dir(spark, "train_and_evaluate", out_dir)
    results = repeated_runs(display_examples(spark, data_dir, out_dir), {"fm": networks.pairwise()}, out_dir, n_runs)
    summary = run_summary(results).drop("runs", "failed")
    return results.join(summary, "model", "left").select("run_id", "model", "test_auc", "test_loss", "auc_mean",
                                                         "auc_std", "loss_mean", "loss_std")


def cross_validate(spark: SparkSession, data_dir: str, out_dir: str | None = None, cfg: T.FitConfig = T.FitConfig(passes=1)) -> DataFrame:
    """Score every display example with a factorisation machine that never saw it: one model for each fold, trained on all others.

    Folds train in ascending order, so all models have the same steps up to the first fold that one of them leaves out. These are taken
    once (`models/shared`), and each model goes on from there. `reports` under the output folder has the loss and AUC of each fold.
    """
    out_dir = output_dir(spark, "cross_validate", out_dir)
    return held_out_scores(display_examples(spark, data_dir, out_dir), networks.pairwise(), out_dir, cfg)


def held_out_scores(ex: Examples, network: networks.Network, out_dir: str, cfg: T.FitConfig = T.FitConfig(passes=1)) -> DataFrame:
    """Each example's score by the model that was trained without its fold."""
    spark, one_pass = ex.rows.sparkSession, replace(cfg, passes=1)

    def one_fold(fold: int, start: T.Step | None) -> tuple:
        weights = start.weights if start else T.untrained(spark, network, ex.feature_space, cfg)
        order = [f for _ in range(cfg.passes) for f in range(1, 11) if f != fold]
        for step in T.steps(ex.rows, network, ex.feature_space, f"{out_dir}/models/fold={fold}", one_pass, order[fold - 1:], start):
            weights = step.weights
        found = T.scored(ex.rows.where(F.col("fold") == fold), weights, ["row_id", "fold"])
        return fold, *metrics.binned_report(write_read(found, f"{out_dir}/scores/held_out={fold}")).values()

    with ThreadPoolExecutor(MODELS_AT_ONCE) as pool:
        last, models_begun = None, []
        for step in T.steps(ex.rows, network, ex.feature_space, f"{out_dir}/models/shared", one_pass, range(1, 10)):
            models_begun += [pool.submit(one_fold, fold, last) for fold in range(len(models_begun) + 1, step.fold + 1)]
            last = step
        models_begun += [pool.submit(one_fold, fold, last) for fold in range(len(models_begun) + 1, 11)]
        reports = [model.result() for model in models_begun]
    write_read(spark.createDataFrame(reports, "fold int, n bigint, auc double, loss double"), f"{out_dir}/reports")
    return spark.read.parquet(f"{out_dir}/scores").select("row_id", "fold", "label", "logit", F.col("score").alias("probability"))


def sparse_history(ex: Examples, network: networks.Network, blocks: int, views: int, out_dir: str, cfg: T.FitConfig = T.FitConfig()) -> DataFrame:
    """Train a network of sparse views and keep its inhibition, scales and share of zeros at every step.

    One row per step, block and view: `alphas` and `gammas` after the step's update, and `zero_share`, the zeros among the view's
    kept values before it. Under `out_dir`, `model` has the last weights, `statistics` those of the embeddings over the training folds, and
    `report` the loss and AUC on fold 1.
    """
    spark, rows, step = ex.rows.sparkSession, [], None
    for step in T.steps(ex.rows, network, ex.feature_space, f"{out_dir}/steps", cfg):
        zeros = step.means[1][2 * network.factors:].reshape(blocks, views)
        for block in range(blocks):
            for view in range(views):
                alphas, gammas = (step.weights.tables[f"{name}_{block + 1}_{view}"][0].tolist() for name in ("alphas", "gammas"))
                rows.append((step.step, block + 1, view, alphas, gammas, float(zeros[block, view])))
    if step is not None:
        train = ex.role("train")
        weights = step.weights.with_means(train, train.count(), network.norm_passes)
        save_network(step, spark, f"{out_dir}/model")
        W.dense_tables(spark, {"embedding_moments": weights.means[0]}, trainable=False).write.parquet(f"{out_dir}/statistics")
        found = T.evaluate(ex.role("test"), weights)
        write_read(spark.createDataFrame([tuple(found.values())], "n bigint, auc double, loss double"), f"{out_dir}/report")
    return write_read(spark.createDataFrame(
        rows, "step int, block int, view int, alphas array<double>, gammas array<double>, zero_share double"), f"{out_dir}/history")


def train_sparse_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """`sparse_history` of two blocks of eight views over the display log."""
    out_dir = output_dir(spark, "train_sparse_model", out_dir)
    ex = display_examples(spark, data_dir, out_dir)
    return sparse_history(ex, networks.sparse(N_DISPLAY, blocks=2, views=8), 2, 8, out_dir)


def select_pairs(ex: Examples, n_fields: int, out_dir: str, keep_ratio: float = 0.5, cfg: T.FitConfig = T.FitConfig(passes=1)) -> DataFrame:
    """Learn a gate for each pair of fields together with all other weights, and keep the top share of the pairs (ties at the cut all stay).

    One row per pair: `pair_index`, `i`, `j`, `gate` and `keep`, also stored as `<out_dir>/pairs`.
    """
    pairs = feat.field_pairs(n_fields)
    if int(len(pairs) * keep_ratio) < 1:
        raise ValueError("keep count is zero: raise keep_ratio")
    network, last = networks.gated(n_fields, models.D), None
    for last in T.steps(ex.rows, network, ex.feature_space, f"{out_dir}/gates", cfg):
        pass
    gates = (last.weights.tables if last else network.dense)["gates"][:, 0]
    rows = [(p, i, j, float(gate)) for p, ((i, j), gate) in enumerate(zip(pairs, gates))]
    found = ex.rows.sparkSession.createDataFrame(rows, "pair_index int, i int, j int, gate double")
    return write_read(feat.prune_mask(found, keep_ratio).select("pair_index", "i", "j", "gate", "keep"), f"{out_dir}/pairs")


def search_examples(spark: SparkSession, data_dir: str, out_dir: str) -> Examples:
    return Examples(*models.prepared_search(spark, data_dir, out_dir))


def select_field_pairs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """`select_pairs` over the search log."""
    out_dir = output_dir(spark, "select_field_pairs", out_dir)
    return select_pairs(search_examples(spark, data_dir, out_dir), models.N_SEARCH, out_dir)


def refit(ex: Examples, n_fields: int, out_dir: str, cfg: T.FitConfig = T.FitConfig()) -> DataFrame:
    """Train a fresh model on the pairs that `select_pairs` stored under `out_dir`, with early stopping; each pair's row gets its test
    metrics. Normalisation uses the statistics of the training folds, kept as `<out_dir>/statistics`."""
    spark = ex.rows.sparkSession
    pairs = spark.read.parquet(f"{out_dir}/pairs")
    kept = [(r["i"], r["j"]) for r in pairs.where("keep = 1").orderBy("pair_index").collect()]
    network = networks.gated(n_fields, models.D, kept)
    _, best = early_stopping(ex, network, f"{out_dir}/refit", cfg)
    test = {"auc": None, "loss": None}
    if best:
        train = ex.role("train")
        weights = best.weights.with_means(train, train.count(), network.norm_passes)
        W.dense_tables(spark, {"pair_moments": weights.means[0]}, trainable=False).write.parquet(f"{out_dir}/statistics")
        test = T.evaluate(ex.role("test"), weights)
    return pairs.select("*", F.lit(test["auc"]).cast("double").alias("test_auc"), F.lit(test["loss"]).cast("double").alias("test_loss"))


def fit_select_refit(spark: SparkSession, data_dir: str, out_dir: str | None = None, keep_ratio: float = 0.5) -> DataFrame:
    """Learn which field pairs of the search log matter, then train a fresh model with those alone and test it."""
    out_dir = output_dir(spark, "fit_select_refit", out_dir)
    ex = search_examples(spark, data_dir, out_dir)
    select_pairs(ex, models.N_SEARCH, out_dir, keep_ratio)
    return refit(ex, models.N_SEARCH, out_dir)
