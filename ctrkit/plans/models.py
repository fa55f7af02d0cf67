"""Model jobs over prepared examples: stored stand-in models, embedding lookups, interaction features,
sparse filters, scoring and evaluation.

A stored model is a weight table (name, row, vec, trainable) plus a JSON config. Stand-in weights are a
deterministic function of (table name, row-major position), so a model can be rebuilt anywhere without
shipping it; the jobs still read the stored tables, as a user's trained model would be read.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ctrkit.functions.hashing import portable_hash
from ctrkit.operators import features as feat
from ctrkit.operators import metrics as m
from ctrkit.operators import networks
from ctrkit.operators import weights as W
from ctrkit.operators.split import role_rows, split_roles
from ctrkit.plans import mobile, search, shop
from ctrkit.plans.common import output_dir
from ctrkit.session import cut_lineage
from ctrkit.spec import MOBILE_FIELDS, SEARCH_FIELDS, SHOP_FIELDS

D = 4  # embedding width of the stand-in models
N_SEARCH = len(SEARCH_FIELDS)


def _feature_space(spark: SparkSession, layout_path: str) -> int:
    return int(spark.read.parquet(layout_path).agg(F.max("feature_space")).first()[0])


def prepared_search(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, int]:
    ex = search.prepare_search_ad_log(spark, data_dir, f"{out_dir}/search")
    return ex, _feature_space(spark, f"{out_dir}/search/layout")


def stand_in_model(spark: SparkSession, feature_space: int, path: str, dense: dict[str, tuple[int, int]],
                   width: int = D, extra_config: dict | None = None, more_embeddings: tuple[str, ...] = (),
                   fitted: dict[str, np.ndarray] | None = None) -> DataFrame:
    """Build and save a stand-in model: 'embedding' (V x width), 'linear' (V x 1) and the given dense tables.

    Tables named `<layer>_norm` hold batch statistics and start neutral; `more_embeddings` are built like 'embedding'.
    `fitted` tables are stored with their own values."""
    tables = [*(W.stand_in_table(spark, name, feature_space, width) for name in ("embedding", *more_embeddings)),
              W.stand_in_table(spark, "linear", feature_space, 1)]
    if dense:
        tables.append(W.dense_tables(spark, {
            name: W.neutral_norm(cols) if name.endswith("_norm") else W.stand_in_matrix(name, rows, cols)
            for name, (rows, cols) in dense.items()} | (fitted or {})))
    weights = tables[0]
    for t in tables[1:]:
        weights = weights.unionByName(t)
    config = {"embedding_width": width, "feature_space": feature_space,
              "tables": list(dict.fromkeys(["embedding", *more_embeddings, "linear", *dense, *(fitted or {})])), **(extra_config or {})}
    W.save_model(weights, config, path)
    return W.load_model(spark, path)[0]


def _table(weights: DataFrame, name: str) -> DataFrame:
    return weights.where(F.col("name") == name).select("row", "vec")


def _embedded(spark: SparkSession, data_dir: str, out_dir: str, dense: dict | None = None):
    ex, V = prepared_search(spark, data_dir, out_dir)
    weights = stand_in_model(spark, V, f"{out_dir}/model", dense or {})
    per_field = feat.lookup(ex, _table(weights, "embedding"), V, D)
    return ex, V, weights, per_field


def embedding_lookup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each search example's per-field embedding rows scaled by the feature values."""
    out_dir = output_dir(spark, "embedding_lookup", out_dir)
    return _embedded(spark, data_dir, out_dir)[3]


def linear_term(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each search example's wide term: sum over fields of w[id] * value."""
    out_dir = output_dir(spark, "linear_term", out_dir)
    ex, V = prepared_search(spark, data_dir, out_dir)
    weights = stand_in_model(spark, V, f"{out_dir}/model", {})
    return feat.linear_term(ex, _table(weights, "linear"), V, N_SEARCH)


def _flat(spark, data_dir, out_dir, dense=None, fitted=None):
    ex, V = prepared_search(spark, data_dir, out_dir)
    weights = stand_in_model(spark, V, f"{out_dir}/model", dense or {}, fitted=fitted)
    return ex, V, weights, feat.lookup_flat(ex, _table(weights, "embedding"), V, D, N_SEARCH)


def fm_interaction(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Second-order factorisation-machine term of each example's field embeddings."""
    out_dir = output_dir(spark, "fm_interaction", out_dir)
    x = _flat(spark, data_dir, out_dir)[3]
    return x.select("row_id", feat.fm_term(F.col("x"), N_SEARCH, D).alias("fm"))


def pairwise_interactions(spark: SparkSession, data_dir: str, out_dir: str | None = None, mask=None) -> DataFrame:
    """Dot products of all 55 field pairs of each example, lexicographic order; masked pairs give 0.0."""
    out_dir = output_dir(spark, "pairwise_interactions", out_dir)
    x = _flat(spark, data_dir, out_dir)[3]
    return x.select("row_id", feat.pairwise_dots(F.col("x"), N_SEARCH, D, mask).alias("pairs"))


def _views(x: DataFrame, width: int = 16, n_views: int = 2, block: int = 1) -> DataFrame:
    total = N_SEARCH * D
    views = F.array(*[F.struct(F.lit(v).alias("view"),
                               feat.gather(F.col("x"), feat.view_indices(total, width, block, v)).alias("vec"))
                      for v in range(n_views)])
    return x.select("row_id", F.inline(views))


def static_views(spark: SparkSession, data_dir: str, out_dir: str | None = None, width: int = 16) -> DataFrame:
    """Two fixed pseudo-random views of 16 positions of each example's flattened embedding."""
    out_dir = output_dir(spark, "static_views", out_dir)
    return _views(_flat(spark, data_dir, out_dir)[3], width)


def _sparsified(x: DataFrame, alpha: float = 0.5, steps: int = 5) -> DataFrame:
    return x.select("row_id", feat.competitive_sparsify(F.col("x"), [alpha] * steps, N_SEARCH * D).alias("vec"))


def competitive_sparsify(spark: SparkSession, data_dir: str, out_dir: str | None = None, alpha: float = 0.5,
                         steps: int = 5) -> DataFrame:
    """ReLU, then `steps` rounds of subtracting alpha times the mean with rectification."""
    out_dir = output_dir(spark, "competitive_sparsify", out_dir)
    return _sparsified(_flat(spark, data_dir, out_dir)[3], alpha, steps)


def gate_sparsity(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Share of exact zeros over all sparsified vectors."""
    out_dir = output_dir(spark, "gate_sparsity", out_dir)
    s = _sparsified(_flat(spark, data_dir, out_dir)[3])
    n, z = feat.zero_share(F.col("vec"))
    agg = s.agg(F.sum(n).cast("long").alias("entries"), F.sum(z).cast("long").alias("zeros"))
    return agg.select("entries", "zeros", F.when(F.col("entries") > 0, F.col("zeros") / F.col("entries"))
                      .alias("zero_share"))


def topk_sparsify(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 8) -> DataFrame:
    """The k largest entries of each flattened embedding, descending."""
    out_dir = output_dir(spark, "topk_sparsify", out_dir)
    x = _flat(spark, data_dir, out_dir)[3]
    return x.select("row_id", feat.topk(F.col("x"), k).alias("vec"))


#: What merging two views by learned weights stores: scale and shift of each view's normalisation, and two small layers.
FUSE_TABLES = {"view_scale": (2, 16), "view_shift": (2, 16), "squeeze_w": (2, 1), "squeeze_b": (1, 1), "excite_w": (1, 2), "excite_b": (1, 2)}


def fuse_views(spark: SparkSession, data_dir: str, out_dir: str | None = None, mode: str = "mean",
               width: int = 16) -> DataFrame:
    """Layer-normalise the two static views (eps 1e-6) and merge them by mean, concatenation or 'squeeze': a sum weighted by the views
    themselves, with stored layers and a stored scale and shift of each view."""
    if mode not in ("mean", "concat", "squeeze"):
        raise ValueError(f"unknown fuse mode {mode!r}")
    out_dir = output_dir(spark, "fuse_views", out_dir)
    learned = {n: (rows, width if n.startswith("view_") else cols) for n, (rows, cols) in FUSE_TABLES.items()} if mode == "squeeze" else None
    _, _, weights, x = _flat(spark, data_dir, out_dir, learned)
    total = N_SEARCH * D
    views = [feat.layer_norm(feat.gather(F.col("x"), feat.view_indices(total, width, 1, v)), width, 1e-6)
             for v in range(2)]
    if mode == "squeeze":
        tables = W.dense_matrices(weights, list(learned))
        views = [feat.scale_shift(v, tables["view_scale"][k], tables["view_shift"][k]) for k, v in enumerate(views)]
        fused = feat.squeeze_excite(F.array(*views), width, tables)
    else:
        fused = feat.mean_of(views) if mode == "mean" else F.concat(*views)
    return x.select("row_id", fused.alias("vec"))


def fuse_views_weighted(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The two views merged with weights that each example's views decide."""
    return fuse_views(spark, data_dir, out_dir, mode="squeeze")


def batch_normalize(spark: SparkSession, data_dir: str, out_dir: str | None = None, mode: str = "field",
                    eps: float = 1e-3) -> DataFrame:
    """Standardise embedded rows by whole-table statistics per field (or per embedding dimension)."""
    out_dir = output_dir(spark, "batch_normalize", out_dir)
    per_field = _embedded(spark, data_dir, out_dir)[3]
    comps = per_field.select("row_id", "field_pos", F.posexplode("vec").alias("c", "v"))
    if mode == "field":
        stats = comps.groupBy("field_pos").agg(F.avg("v").alias("mu"), F.var_pop("v").alias("var"))
        out = per_field.join(F.broadcast(stats), "field_pos")
        vec = F.transform("vec", lambda t: (t - F.col("mu")) / F.sqrt(F.col("var") + eps))
    elif mode == "dimension":
        stats = comps.groupBy("c").agg(F.avg("v").alias("mu"), F.var_pop("v").alias("var")).orderBy("c")
        rows = stats.collect()  # one row per embedding dimension
        mu = F.array(*[F.lit(float(r["mu"])) for r in rows])
        sd = F.array(*[F.lit(float(np.sqrt(r["var"] + eps))) for r in rows])
        out = per_field
        vec = F.transform("vec", lambda t, i: (t - F.get(mu, i)) / F.get(sd, i))
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return out.select("row_id", "field_pos", vec.alias("vec"))


def prune_interactions(spark: SparkSession, data_dir: str, keep_ratio: float = 0.5) -> DataFrame:
    """Field pairs of the search log with stand-in gates; keep those at or above the m-th largest gate."""
    from ctrkit.operators.vocab import fit_vocabulary
    from ctrkit.sources.logs import read_search_ad_log
    from ctrkit.spec import search_policy

    _, layout = fit_vocabulary(read_search_ad_log(spark, data_dir), SEARCH_FIELDS, search_policy())
    n = layout.select(F.col("field_pos").alias("i"))
    pairs = n.where(F.col("i") < len(SEARCH_FIELDS) - 1).select(
        "i", F.explode(F.sequence(F.col("i") + 1, F.lit(len(SEARCH_FIELDS) - 1))).alias("j"))
    nf = len(SEARCH_FIELDS)
    index = (F.col("i") * (2 * nf - F.col("i") - 1) / 2 + (F.col("j") - F.col("i") - 1)).cast("int")
    gates = pairs.select(index.alias("pair_index"), F.col("i").cast("int"), F.col("j").cast("int"))
    gates = gates.withColumn(
        "gate", (F.pmod(portable_hash("gate", F.col("pair_index")), F.lit(2001)) - 1000).cast("double") / 1000.0)
    m_keep = int(np.floor(nf * (nf - 1) // 2 * keep_ratio))
    if m_keep < 1:
        raise ValueError("keep count is zero: raise keep_ratio")
    return feat.prune_mask(gates, keep_ratio).select("pair_index", "i", "j", "gate", "keep")


# ---------------------------------------------------------------------------------------------------------------
# Scoring with small dense heads as expressions


MLP_TABLES = {"dense_0": (N_SEARCH * D, 4), "bias_0": (1, 4), "dense_1": (4, 1), "bias_1": (1, 1)}
HIDDEN_NORM, NORM_EPS = "dense_0_norm", 1e-3


def hidden_sums(x, tables: dict[str, np.ndarray]) -> list:
    """What reaches each hidden unit: x W0 + b0."""
    w0, b0 = tables["dense_0"], tables["bias_0"][0]
    return [feat._dot(x, F.array(*[F.lit(float(v)) for v in w0[:, k]])) + float(b0[k]) for k in range(w0.shape[1])]


def mlp_logit(x, weights: DataFrame, normalised: bool = False):
    """The network's logit. If `normalised`, the hidden sums are standardised by the model's stored statistics first."""
    P = W.dense_matrices(weights, [*MLP_TABLES, *([HIDDEN_NORM] if normalised else [])])
    hidden = hidden_sums(x, P)
    if normalised:
        mean, variance, scale, shift = P[HIDDEN_NORM]
        hidden = [(h - float(mean[k])) / float(np.sqrt(variance[k] + NORM_EPS)) * float(scale[k]) + float(shift[k])
                  for k, h in enumerate(hidden)]
    out = F.lit(float(P["bias_1"][0][0]))
    for k, h in enumerate(hidden):
        out = out + feat.relu(h) * float(P["dense_1"][k, 0])
    return out


def sigmoid(c):
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-c))


def score_mlp(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored feed-forward network over the flattened embeddings: logit and probability per example."""
    out_dir = output_dir(spark, "score_mlp", out_dir)
    _, _, weights, x = _flat(spark, data_dir, out_dir, MLP_TABLES)
    logit = mlp_logit(F.col("x"), weights)
    return x.select("row_id", logit.alias("logit")).select("row_id", "logit", sigmoid(F.col("logit")).alias("probability"))


def _embedded_by_role(examples: DataFrame, embedding: DataFrame, V: int) -> DataFrame:
    """`row_id`, `role` and the flattened embedding `x` of saved examples."""
    rows = split_roles(examples).select(F.struct("row_id", "role").alias("_row"), "feat_index", "feat_value")
    return feat.lookup_flat(rows, embedding, V, D, N_SEARCH, key="_row").select("_row.*", "x")


def hidden_statistics(x: DataFrame, tables: dict[str, np.ndarray]) -> np.ndarray:
    """Mean and population variance of each hidden sum over all rows of `x`, with scale 1 and shift 0."""
    sums = x.select(*[h.alias(f"h{k}") for k, h in enumerate(hidden_sums(F.col("x"), tables))])
    row = sums.agg(*[F.avg(c) for c in sums.columns], *[F.var_pop(c) for c in sums.columns]).first()
    if row[0] is None:
        raise ValueError("no training examples: normalisation statistics can't be fitted")
    means, variances = np.array(row, dtype=float).reshape(2, -1)
    return np.stack([means, variances, np.ones_like(means), np.zeros_like(means)])


def score_saved(spark: SparkSession, examples_path: str, model_path: str) -> DataFrame:
    """Score prepared examples with a stored network, from their folders alone: nothing is encoded or fitted again."""
    weights, config = W.load_model(spark, model_path)
    x = _embedded_by_role(spark.read.parquet(examples_path), _table(weights, "embedding"), config["feature_space"])
    scored = x.select("row_id", "role", mlp_logit(F.col("x"), weights, normalised=True).alias("logit"))
    return scored.withColumn("probability", sigmoid(F.col("logit")))


def score_saved_examples(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prepare the search log once, store a network with the statistics of its hidden layer over the training folds, and score the
    saved examples of every role."""
    out_dir = output_dir(spark, "score_saved_examples", out_dir)
    ex, V = prepared_search(spark, data_dir, out_dir)
    embedding = W.stand_in_table(spark, "embedding", V, D)
    tables = {name: W.stand_in_matrix(name, *shape) for name, shape in MLP_TABLES.items()}
    train = _embedded_by_role(role_rows(ex, "train"), embedding, V)
    stand_in_model(spark, V, f"{out_dir}/model", MLP_TABLES, fitted={HIDDEN_NORM: hidden_statistics(train, tables)})
    return score_saved(spark, f"{out_dir}/search/examples", f"{out_dir}/model")


def score_deepfm(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored wide + factorisation + deep model: logit = linear + fm + Dense(MLP(x)), no global bias."""
    out_dir = output_dir(spark, "score_deepfm", out_dir)
    ex, V = prepared_search(spark, data_dir, out_dir)
    weights = stand_in_model(spark, V, f"{out_dir}/model", MLP_TABLES)
    x = feat.lookup_flat_linear(ex, _table(weights, "embedding"), _table(weights, "linear"), V, D, N_SEARCH)
    logit = F.coalesce(F.col("linear"), F.lit(0.0)) + feat.fm_term(F.col("x"), N_SEARCH, D) + \
        mlp_logit(F.col("x"), weights)
    out = x.select("row_id", logit.alias("logit"))
    return out.select("row_id", "logit", sigmoid(F.col("logit")).alias("probability"))


def _linear_probabilities(examples: DataFrame, weights: DataFrame, V: int, key: str, n_fields: int, digits: int = 15) -> DataFrame:
    """`key`, `label` and `score`. Logits are rounded to `digits`: where all terms have so many at most, equal sums become ties."""
    table = _table(weights, "linear")
    if feat.fits_broadcast(V, 1):
        # Map-side: the label stays on the row, no join back by key.
        ex = feat.attach_lookup(examples.select(key, "label", "feat_index", "feat_value"), table, 1, n_fields, "_w")
        logit = F.aggregate(F.col("_w"), F.lit(0.0), lambda a, b: a + b)
        return ex.select(key, "label", sigmoid(F.round(logit, digits)).alias("score"))
    lin = feat.linear_term(examples, table, V, key=key)
    scored = examples.select(key, "label").join(lin, key, "left")
    logit = F.coalesce(F.col("linear"), F.lit(0.0))
    return scored.select(key, "label", sigmoid(F.round(logit, digits)).alias("score"))


def score_and_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the mobile holdout rows with a stored linear model and report n, positives, both AUCs, log loss
    and accuracy."""
    out_dir = output_dir(spark, "score_and_report", out_dir)
    hold = mobile.encode_holdout(spark, data_dir, out_dir=f"{out_dir}/holdout")
    V = _feature_space(spark, f"{out_dir}/holdout/layout")
    weights = stand_in_model(spark, V, f"{out_dir}/model", {})
    keyed = hold.withColumn("_k", F.monotonically_increasing_id())
    keyed = cut_lineage(keyed)
    scored = _linear_probabilities(keyed, W.load_model(spark, f"{out_dir}/model")[0], V, "_k",
                                    len(MOBILE_FIELDS), digits=4).withColumn(
        "model", F.lit("linear"))
    return _report(scored)


def grouped_auc(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How well the stored linear model ranks the holdout impressions of each device, and all of them together."""
    out_dir = output_dir(spark, "grouped_auc", out_dir)
    hold = mobile.encode_holdout(spark, data_dir, out_dir=f"{out_dir}/holdout", keep=("device_id",))
    V = _feature_space(spark, f"{out_dir}/holdout/layout")
    stand_in_model(spark, V, f"{out_dir}/model", {})
    weights, _ = W.load_model(spark, f"{out_dir}/model")
    # Repeated impressions count each time, so each row gets a number of its own.
    rows = cut_lineage(hold.select(F.struct(F.monotonically_increasing_id().alias("n"), F.col("device_id").alias("user"), "label").alias(
        "_row"), "feat_index", "feat_value"))
    scored = feat.linear_term(rows, _table(weights, "linear"), V, len(MOBILE_FIELDS), key="_row")
    # Weights have four decimals: rounding makes equal sums equal whatever the order of their terms.
    return m.grouped_auc(cut_lineage(scored.select("_row.user", "_row.label", F.round("linear", 4).alias("score"))))


def field_importance(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How much worse the stored linear model ranks the holdout impressions when one field is missing in all of them.

    Every row is looked up once; leaving a field out subtracts its term. One row per field; metrics are null without rows, and AUCs
    also with a single label.
    """
    out_dir = output_dir(spark, "field_importance", out_dir)
    hold = mobile.encode_holdout(spark, data_dir, out_dir=f"{out_dir}/holdout")
    V = _feature_space(spark, f"{out_dir}/holdout/layout")
    stand_in_model(spark, V, f"{out_dir}/model", {})
    weights, _ = W.load_model(spark, f"{out_dir}/model")
    rows = cut_lineage(hold.select(F.struct(F.monotonically_increasing_id().alias("n"), "label").alias("_row"), "feat_index", "feat_value"))
    terms = feat.lookup_flat(rows, _table(weights, "linear"), V, 1, len(MOBILE_FIELDS), key="_row")
    return importance(terms.select("_row.label", F.col("x").alias("terms")), MOBILE_FIELDS)


def importance(terms: DataFrame, fields: Sequence[str], digits: int = 4) -> DataFrame:
    """`field`, `auc`, `auc_without`, `loss`, `loss_without` and `place` from the `terms` of each row's logit, one a field, and its `label`.

    Logits are rounded to `digits`, which makes equal sums ties. Equal scores are counted before they are shuffled.
    """
    spark = terms.sparkSession
    whole = F.aggregate("terms", F.lit(0.0), lambda a, b: a + b)
    left_out = F.array(F.struct(F.lit(-1).alias("field_pos"), F.lit(0.0).alias("term")),
                       *[F.struct(F.lit(i).alias("field_pos"), F.get("terms", F.lit(i)).alias("term")) for i in range(len(fields))])
    each = terms.select("label", whole.alias("logit"), F.inline(left_out)).select(
        "label", "field_pos", sigmoid(F.round(F.col("logit") - F.col("term"), digits)).alias("score"))
    counts = cut_lineage(m.score_counts(each, ["field_pos"]))
    found = cut_lineage(m.auc_from_counts(counts, ["field_pos"]).join(m.log_loss_from_counts(counts, ["field_pos"]), "field_pos"))
    # One row a field from here on, and one for all fields together.
    names = spark.createDataFrame([(-1, None), *enumerate(fields)], "field_pos int, field string")
    all_rows = Window.partitionBy(F.lit(0))
    together = F.col("field").isNull()
    rows = names.join(found, "field_pos", "left").select(
        "field", F.col("auc").alias("auc_without"), F.col("log_loss").alias("loss_without"),
        F.max(F.when(together, F.col("auc"))).over(all_rows).alias("auc"), F.max(F.when(together, F.col("log_loss"))).over(all_rows).alias("loss"),
        F.collect_list(F.when(~together, F.col("auc"))).over(all_rows).alias("others"))
    lower = F.filter("others", lambda a: a < F.col("auc_without") - 1e-12)
    return rows.where(~together).select("field", "auc", "auc_without", "loss", "loss_without",
                                        F.when(F.col("auc_without").isNotNull(), F.size(lower) + 1).alias("place"))


def _report(scored: DataFrame) -> DataFrame:
    """One row: n, positives, both AUCs, log loss and accuracy of one scored set (each metric is a one-row
    aggregate, read back and assembled; null when undefined)."""
    spark = scored.sparkSession
    scored = cut_lineage(scored)

    def one(df, col):
        r = df.first()
        return r[col] if r is not None else None

    n = one(m.log_loss(scored), "n") or 0
    row = (int(n), int(scored.where(F.col("label") == 1).count()), one(m.auc_exact(scored), "auc"),
           one(m.auc_binned(scored), "auc"), one(m.log_loss(scored), "log_loss"),
           one(m.threshold_metrics(scored).where(F.col("rule") == "ge"), "accuracy") if n else None)
    return spark.createDataFrame([row], "n bigint, positives bigint, auc_exact double, auc_binned double, "
                                        "log_loss double, accuracy double")


def evaluate_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loss and binned AUC of a stored linear model on the held-out shop test set."""
    out_dir = output_dir(spark, "evaluate_model", out_dir)
    ex = shop.prepare_shop_log(spark, data_dir, f"{out_dir}/shop")
    V = _feature_space(spark, f"{out_dir}/shop/layout")
    stand_in_model(spark, V, f"{out_dir}/model", {})
    weights = W.load_model(spark, f"{out_dir}/model")[0]
    test = ex.where(F.col("sample_set") == "test")
    scored = _linear_probabilities(test, weights, V, "row_id", len(SHOP_FIELDS)).withColumn("model", F.lit("linear"))
    rep = _report(scored)
    return rep.select("n", "positives", F.col("log_loss").alias("loss"), F.col("auc_binned").alias("auc"))


# ---------------------------------------------------------------------------------------------------------------
# Stored model round trip and summaries


def _mobile_model(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    from ctrkit.operators.vocab import fit_vocabulary
    from ctrkit.sources.logs import read_mobile_ad_log
    from ctrkit.spec import MOBILE_FIELDS, mobile_policy

    _, layout = fit_vocabulary(read_mobile_ad_log(spark, data_dir), MOBILE_FIELDS, mobile_policy())
    V = int(layout.agg(F.max("feature_space")).first()[0])
    weights = W.stand_in_table(spark, "embedding", V, D).unionByName(W.stand_in_table(spark, "linear", V, 1)) \
        .unionByName(W.stand_in_table(spark, "dense_0", 92, 2))
    W.save_model(weights, {"embedding_width": D, "feature_space": V, "tables": ["embedding", "linear", "dense_0"]},
                 f"{out_dir}/model")
    restored, config = W.load_model(spark, f"{out_dir}/model")
    if config["feature_space"] != V:
        raise AssertionError("restored config differs from the saved one")
    return restored


def model_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save a stand-in model's weight tables and config, restore them, and return the restored weights."""
    out_dir = output_dir(spark, "model_roundtrip", out_dir)
    return _mobile_model(spark, data_dir, out_dir).select("name", "row", "vec", "trainable")


def weight_stats(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean, spread, range and a 10-bin histogram per weight table of the restored model (step 0)."""
    out_dir = output_dir(spark, "weight_stats", out_dir)
    return W.weight_stats(_mobile_model(spark, data_dir, out_dir), step=0)


def parameter_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All parameters, and trainable ones outside the embedding tables, of the restored model."""
    out_dir = output_dir(spark, "parameter_counts", out_dir)
    return W.parameter_counts(_mobile_model(spark, data_dir, out_dir))



# ---------------------------------------------------------------------------------------------------------------
# Scoring with NumPy kernels on Arrow batches


def _dense(name: str, rows: int, cols: int, bias: bool = True) -> dict[str, tuple[int, int]]:
    out = {f"{name}_w": (rows, cols)}
    if bias:
        out[f"{name}_b"] = (1, cols)
    return out


def _norm(name: str, cols: int) -> dict[str, tuple[int, int]]:
    return {f"{name}_norm": (4, cols)}


def _mlp_tables(prefix: str, widths: list[int], bn: bool = False) -> dict:
    out = {}
    for i in range(len(widths) - 1):
        out.update(_dense(f"{prefix}{i}", widths[i], widths[i + 1]))
        if bn:
            out.update(_norm(f"{prefix}{i}", widths[i + 1]))
    return out


def _model_specs() -> dict[str, tuple[dict, dict]]:
    """(config, dense tables) of each scoring model over the 11 search fields with width 4."""
    Dx = N_SEARCH * D
    specs: dict[str, tuple[dict, dict]] = {}
    t = {}
    for layer in range(2):
        t.update(_dense(f"cross{layer}", Dx, Dx))
    t.update(_mlp_tables("deep", [Dx, 16, 16]))
    t.update(_dense("head", Dx + 16, 1))
    specs["cross"] = ({"cross_layers": 2, "deep_layers": 2, "stacked": False}, t)
    specs["cross_stacked"] = ({"cross_layers": 2, "deep_layers": 2, "stacked": True}, t | _dense("head", 16, 1))
    t = {}
    for layer in range(2):
        t[f"gate{layer}_w"] = (Dx, 4)
        t[f"bias{layer}"] = (1, Dx)
        for e in range(4):
            t[f"v{layer}_{e}"], t[f"c{layer}_{e}"], t[f"u{layer}_{e}"] = (Dx, 8), (8, 8), (Dx, 8)
    t.update(_mlp_tables("deep", [Dx, 16, 16]))
    t.update(_dense("head", Dx + 16, 1))
    specs["cross_mixture"] = ({"cross_layers": 2, "experts": 4, "deep_layers": 2}, t)
    t = {}
    for blk in range(3):
        for n in ("q", "k", "v", "r"):
            t.update(_dense(f"{n}{blk}", D if blk == 0 else 8, 8))
    t.update(_dense("head", N_SEARCH * 8, 1))
    specs["attention"] = ({"fields": N_SEARCH, "width": D, "heads": 2, "units": 8, "blocks": 3}, t)
    t = {"log_w": (N_SEARCH, 5)} | _norm("log", D) | _norm("exp", D)
    t.update(_mlp_tables("deep", [5 * D, 64, 64, 64], bn=True))
    t.update(_dense("head", 64, 1))
    specs["log_network"] = ({"fields": N_SEARCH, "width": D, "deep_layers": 3, "fused": False}, t)
    specs["log_network_fused"] = ({"fields": N_SEARCH, "width": D, "deep_layers": 3, "fused": True}, t | _mlp_tables(
        "second", [Dx, 64, 64, 64], bn=True) | _dense("second_head", 64, 1) | _dense("fusion", 2, 1))
    n_pairs = N_SEARCH * (N_SEARCH - 1) // 2
    t = {"gates": (1, n_pairs)} | _norm("pairs", n_pairs)
    t.update(_mlp_tables("deep", [Dx, 16, 16, 16]))
    t.update(_dense("deep_out", 16, 1))
    t.update({"head_w": (1, 1), "head_b": (1, 1)})
    specs["gated_pairs"] = ({"fields": N_SEARCH, "width": D, "deep_layers": 3}, t)
    t = {"y0": (N_SEARCH, 3), "lcb0": (N_SEARCH, 4), "res0": (N_SEARCH, 8), "y1": (8, 3), "lcb1": (8, 4)}
    t.update(_dense("fmb0_0", N_SEARCH * 3, 16))
    t.update(_dense("fmb0_out", 16, 4 * D))
    t.update(_dense("fmb1_0", 8 * 3, 16))
    t.update(_dense("fmb1_out", 16, 4 * D))
    t.update(_mlp_tables("head_mlp", [8 * D, 32, 32], bn=True))
    t.update(_dense("head", 32, 1))
    specs["stacked_fm"] = ({"fields": N_SEARCH, "width": D, "layers": 2, "fmb": 4}, t)
    t = {}
    for tok in range(4):
        t.update(_dense(f"tok{tok}", Dx // 4, 8))
        for blk in range(2):
            t.update(_dense(f"ff{blk}_{tok}_up", 8, 16) | _dense(f"ff{blk}_{tok}_down", 16, 8))
    t.update(_dense("top", 8, 16))
    t.update(_dense("head", 16, 1))
    specs["token_mixer"] = ({"tokens": 4, "hidden": 8, "blocks": 2}, t)
    t = _norm("input", Dx)
    for blk in range(2):
        for v in range(4):
            t.update(_dense(f"b{blk}v{v}_0", 16, 16))
            t.update(_dense(f"b{blk}v{v}_1", 16, 16))
    t.update(_dense("top", 16, 16))
    t.update(_dense("head", 16, 1))
    specs["static_sparse"] = ({"blocks": 2, "views": 4, "view_width": 16}, t)
    t = _norm("input", Dx) | {name: table.shape for name, table in sparse_tables().items()}
    specs["dynamic_sparse"] = ({"blocks": 2, "views": 8}, t)
    t = _norm("input", Dx)
    for v in range(4):
        t[f"in{v}"] = (Dx, 16)
        t.update(_dense(f"d{v}", 8, 16))
    t.update(_dense("head", 16, 1))
    specs["topk_sparse"] = ({"views": 4, "k": 8}, t)
    return specs


def sparse_tables() -> dict[str, np.ndarray]:
    """The tables of two blocks of eight sparse views, as training starts with them."""
    tables = networks.sparse(N_SEARCH, D, blocks=2, views=8).dense
    return {name: table for name, table in tables.items() if not name.startswith("input_")}


def score_model(spark: SparkSession, data_dir: str, model: str, out_dir: str | None = None,
                gate_mask: list[int] | None = None) -> DataFrame:
    """Score every search example with a stored model of the given kind (see `_model_specs`)."""
    from ctrkit.operators.scoring import score_batches

    out_dir = output_dir(spark, f"score_{model}", out_dir)
    config, tables = _model_specs()[model]
    if model == "gated_pairs":
        ex, V = prepared_search(spark, data_dir, out_dir)
        weights = stand_in_model(spark, V, f"{out_dir}/model", tables)
        x = feat.lookup_flat_linear(ex, _table(weights, "embedding"), _table(weights, "linear"), V, D, N_SEARCH)
    elif config.get("fused"):
        ex, V = prepared_search(spark, data_dir, out_dir)
        weights = stand_in_model(spark, V, f"{out_dir}/model", tables, more_embeddings=("second_embedding",))
        # Both tables have a row for each feature id: laid side by side, one lookup serves both.
        second = _table(weights, "second_embedding").withColumnRenamed("vec", "_second")
        both = _table(weights, "embedding").join(second, "row").select("row", F.concat("vec", "_second").alias("vec"))
        x = feat.lookup_flat(ex, both, V, 2 * D, N_SEARCH)
    else:
        ex, V, weights, x = _flat(spark, data_dir, out_dir, tables, sparse_tables() if model == "dynamic_sparse" else None)
    params = W.dense_matrices(weights, list(tables))
    if model == "gated_pairs":
        n_pairs = tables["gates"][1]
        params["mask"] = np.array([gate_mask or [1] * n_pairs], dtype=float)
    return score_batches(x, model, params, config)


def score_cross(spark: SparkSession, data_dir: str, stacked: bool = False) -> DataFrame:
    """Stored cross network: two cross layers in parallel with a deep net or, if `stacked`, below it."""
    return score_model(spark, data_dir, "cross_stacked" if stacked else "cross")


def score_cross_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored low-rank mixture-of-experts cross network (4 experts, rank 8)."""
    return score_model(spark, data_dir, "cross_mixture")


def score_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored multi-head self-attention model over field embeddings (3 blocks, 2 heads)."""
    return score_model(spark, data_dir, "attention")


def score_log_network(spark: SparkSession, data_dir: str, fused: bool = False) -> DataFrame:
    """Stored logarithmic-neuron network (5 neurons, 3 x 64 deep layers); if `fused`, together with a deep net over
    a second embedding table."""
    return score_model(spark, data_dir, "log_network_fused" if fused else "log_network")


def score_gated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored model with gated field-pair interactions plus the wide term and a deep net."""
    return score_model(spark, data_dir, "gated_pairs")


def score_stacked_fm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored stack of two factorisation-machine interaction layers."""
    return score_model(spark, data_dir, "stacked_fm")


def score_token_mixer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored token-mixing network (4 tokens, width 8, 2 blocks)."""
    return score_model(spark, data_dir, "token_mixer")


def score_static_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored model over static pseudo-random views (2 blocks of 4 views x 16)."""
    return score_model(spark, data_dir, "static_sparse")


def score_dynamic_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored model whose views are sparsified by competitive subtraction (4 views, 5 steps)."""
    return score_model(spark, data_dir, "dynamic_sparse")


def score_topk_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored model whose views keep their top 8 entries."""
    return score_model(spark, data_dir, "topk_sparse")
