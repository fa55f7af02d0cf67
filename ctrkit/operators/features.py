"""Per-example feature interactions and sparse filters as built-in array expressions (no Python worker).

The embedding lookup is an equi-join of (example, field) rows to the embedding table on feature id: broadcast
when the table's size (feature space x width, known from the layout) is within `broadcast_bytes`, a shuffle
join otherwise, where adaptive execution splits hot ids (missing and fallback ids are hot by nature). When the
table broadcasts, the flattened vectors are built by one map-side join per field, with no shuffle at all. Every
other operator here works on one example's vectors in place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_BYTES = 256 << 20
#: What a table row takes in a broadcast beside its numbers: the id, the array's header and the hash table's entry.
ROW_BYTES = 64


def lookup(examples: DataFrame, table: DataFrame, feature_space: int, width: int,
           broadcast_bytes: int = DEFAULT_BROADCAST_BYTES, key: str = "row_id") -> DataFrame:
    """(key, field_pos, vec): table row feat_index[p] times feat_value[p] for every field position p."""
    ex = examples.select(key, F.posexplode(F.arrays_zip("feat_index", "feat_value")).alias("field_pos", "_z"))
    ex = ex.select(key, F.col("field_pos").cast("int"), F.col("_z.feat_index").alias("_fid"),
                   F.col("_z.feat_value").alias("_fv"))
    emb = table.select(F.col("row").alias("_fid"), F.col("vec").alias("_vec"))
    if fits_broadcast(feature_space, width, broadcast_bytes):
        emb = F.broadcast(emb)
    joined = ex.join(emb, "_fid", "left")
    vec = F.transform(F.coalesce(F.col("_vec"), F.array_repeat(F.lit(0.0), width)), lambda v: v * F.col("_fv"))
    return joined.select(key, "field_pos", vec.alias("vec"))


def flatten_fields(per_field: DataFrame, key: str = "row_id") -> DataFrame:
    """(key, x): the field vectors of each example concatenated in field order (field-major)."""
    grouped = per_field.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("field_pos", "vec"))).alias("_e"))
    return grouped.select(key, F.flatten(F.transform("_e", lambda s: s["vec"])).alias("x"))


def _scaled_by(value: Column):
    """A one-argument element function for `transform` (a second argument would be taken as the index)."""
    return lambda v: v * value


def attach_lookup(examples: DataFrame, table: DataFrame, width: int, n_fields: int, name: str) -> DataFrame:
    """`examples` plus column `name`: each field's table row times its value, concatenated in field order.

    One broadcast hash join per field position against the same broadcast table, so the example rows are never
    exploded or shuffled; Spark builds the broadcast once and reuses it. Only for tables within the budget."""
    emb = F.broadcast(table.select(F.col("row").alias("_fid"), F.col("vec").alias("_vec")))
    out = examples
    zeros = F.array_repeat(F.lit(0.0), width)
    for p in range(n_fields):
        side = emb.alias(f"_e{p}")
        out = out.join(side, F.get(F.col("feat_index"), p) == F.col(f"_e{p}._fid"), "left").select(
            *out.columns, F.col(f"_e{p}._vec").alias(f"_raw{p}"))
    vecs = [F.transform(F.coalesce(F.col(f"_raw{p}"), zeros), _scaled_by(F.get(F.col("feat_value"), p)))
            for p in range(n_fields)]
    return out.select(*examples.columns, F.flatten(F.array(*vecs)).alias(name))


def fits_broadcast(feature_space: int, width: int, broadcast_bytes: int = DEFAULT_BROADCAST_BYTES, tables: int = 1) -> bool:
    """Whether `tables` tables of `feature_space` rows, `width` numbers wide in all, may be sent to every task."""
    return feature_space * (tables * ROW_BYTES + 8 * width) <= broadcast_bytes


def lookup_flat(examples: DataFrame, table: DataFrame, feature_space: int, width: int, n_fields: int,
                broadcast_bytes: int = DEFAULT_BROADCAST_BYTES, key: str = "row_id") -> DataFrame:
    """(key, x): every field's table row times its value, concatenated in field order (field-major).

    Within the broadcast budget this is `n_fields` map-side joins and no shuffle; beyond it, the distributed
    lookup join followed by one regrouping by key."""
    if not fits_broadcast(feature_space, width, broadcast_bytes):
        return flatten_fields(lookup(examples, table, feature_space, width, broadcast_bytes, key), key)
    ex = examples.select(key, "feat_index", "feat_value")
    return attach_lookup(ex, table, width, n_fields, "x").select(key, "x")


def linear_term(examples: DataFrame, weights: DataFrame, feature_space: int, n_fields: int | None = None,
                broadcast_bytes: int = DEFAULT_BROADCAST_BYTES, key: str = "row_id") -> DataFrame:
    """(key, linear) = sum over fields of w[feat_index] * feat_value; map-side when the weights broadcast and
    the field count is given, else a lookup join and a sum per key."""
    if n_fields is not None and fits_broadcast(feature_space, 1, broadcast_bytes):
        ex = examples.select(key, "feat_index", "feat_value")
        return attach_lookup(ex, weights, 1, n_fields, "_w").select(key, _sum(F.col("_w")).alias("linear"))
    per = lookup(examples, weights, feature_space, 1, broadcast_bytes, key)
    return per.groupBy(key).agg(F.sum(F.get(F.col("vec"), 0)).alias("linear"))


def lookup_flat_linear(examples: DataFrame, embedding: DataFrame, linear: DataFrame, feature_space: int,
                       width: int, n_fields: int, broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
                       key: str = "row_id") -> DataFrame:
    """(key, x, linear) in one pass over the examples when both tables broadcast; otherwise the two lookups
    are joined on the key."""
    if fits_broadcast(feature_space, width + 1, broadcast_bytes, tables=2):
        ex = examples.select(key, "feat_index", "feat_value")
        ex = attach_lookup(ex, embedding, width, n_fields, "x")
        ex = attach_lookup(ex, linear, 1, n_fields, "_w")
        return ex.select(key, "x", _sum(F.col("_w")).alias("linear"))
    x = lookup_flat(examples, embedding, feature_space, width, n_fields, broadcast_bytes, key)
    lin = linear_term(examples, linear, feature_space, n_fields, broadcast_bytes, key)
    return x.join(lin, key, "left")


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda a, b: a + b)


def _field(x: Column, f: int, d: int) -> Column:
    return F.slice(x, f * d + 1, d)


def _dot(a: Column, b: Column) -> Column:
    return _sum(F.zip_with(a, b, lambda u, v: u * v))


def fm_term(x: Column, n_fields: int, d: int) -> Column:
    """1/2 sum_c ((sum_f E[f,c])^2 - sum_f E[f,c]^2), in O(F d)."""
    comp = [F.aggregate(F.sequence(F.lit(0), F.lit(n_fields - 1)), F.struct(F.lit(0.0).alias("s"), F.lit(0.0).alias("q")),
                        lambda acc, f: F.struct((acc["s"] + F.get(x, f * d + c)).alias("s"),
                                                (acc["q"] + F.get(x, f * d + c) * F.get(x, f * d + c)).alias("q")),
                        lambda acc: acc["s"] * acc["s"] - acc["q"]) for c in range(d)]
    total = comp[0]
    for c in comp[1:]:
        total = total + c
    return total * 0.5


def field_pairs(n_fields: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(n_fields) for j in range(i + 1, n_fields)]


def pairwise_dots(x: Column, n_fields: int, d: int, mask: Sequence[int] | None = None) -> Column:
    """Dot product of every field pair i < j in lexicographic order; masked pairs give 0.0."""
    pairs = field_pairs(n_fields)
    mask = list(mask) if mask is not None else [1] * len(pairs)
    if len(mask) != len(pairs):
        raise ValueError(f"mask needs {len(pairs)} entries")
    return F.array(*[_dot(_field(x, i, d), _field(x, j, d)) if keep else F.lit(0.0)
                     for (i, j), keep in zip(pairs, mask)])


def view_indices(total: int, width: int, block: int, view: int) -> list[int]:
    """First `width` positions of the seeded permutations of 0..total-1 (legacy Mersenne Twister, seed
    1000 * block + view); further permutations of the same stream are chained when width > total."""
    rng = np.random.RandomState(1000 * block + view)
    out: list[int] = []
    while len(out) < width:
        out.extend(int(i) for i in rng.permutation(total))
    return out[:width]


def gather(x: Column, idx: Sequence[int]) -> Column:
    return F.array(*[F.get(x, int(i)) for i in idx])


def relu(c: Column) -> Column:
    return F.greatest(c, F.lit(0.0))


def competitive_sparsify(x: Column, alphas: Sequence[float], size: int, gamma: float | Sequence[float] = 1.0) -> Column:
    """x = ReLU(x); for each alpha_t: x = ReLU(x - alpha_t * mean(x)) with the mean over all entries; then gamma * x.

    The vector and its mean travel together in one `aggregate` state, so each step is linear in the width.
    """
    start = F.transform(x, relu)
    init = F.struct(start.alias("v"), (_sum(start) / size).alias("m"))

    def step(acc, a):
        nxt = F.transform(acc["v"], lambda v: relu(v - a * acc["m"]))
        return F.struct(nxt.alias("v"), (_sum(F.transform(acc["v"], lambda v: relu(v - a * acc["m"]))) / size).alias("m"))

    out = F.aggregate(F.array(*[F.lit(float(a)) for a in alphas]), init, step, lambda acc: acc["v"])
    if isinstance(gamma, (int, float)):
        return out if gamma == 1.0 else F.transform(out, lambda v: v * float(gamma))
    g = F.array(*[F.lit(float(v)) for v in gamma])
    return F.zip_with(out, g, lambda v, w: v * w)


def topk(x: Column, k: int) -> Column:
    """The k largest entries, descending; positions dropped, repeats kept."""
    return F.slice(F.sort_array(x, asc=False), 1, k)


def layer_norm(v: Column, size: int, eps: float) -> Column:
    """(v - mean) / sqrt(population variance + eps).

    The vector, its mean and its deviation are each bound once as the element of a one-element array; written
    straight into the lambdas, they would be worked out again for every element.
    """
    def deviations(x: Column) -> Column:
        return F.transform(F.array(_sum(x) / size), lambda mean: F.transform(x, lambda t: t - mean))[0]

    def scaled(d: Column) -> Column:
        root = F.sqrt(_sum(F.transform(d, lambda t: t * t)) / size + eps)
        return F.transform(F.array(root), lambda r: F.transform(d, lambda t: t / r))[0]

    centred = F.transform(F.array(v), deviations)
    return F.transform(centred, scaled)[0]


def scale_shift(v: Column, scale: Sequence[float], shift: Sequence[float]) -> Column:
    """v times `scale` plus `shift`, entry by entry."""
    scaled = F.zip_with(v, F.array(*[F.lit(float(s)) for s in scale]), lambda t, s: t * s)
    return F.zip_with(scaled, F.array(*[F.lit(float(s)) for s in shift]), lambda t, s: t + s)


def mean_of(arrays: Sequence[Column]) -> Column:
    out = arrays[0]
    for a in arrays[1:]:
        out = F.zip_with(out, a, lambda p, q: p + q)
    return F.transform(out, lambda t: t / len(arrays))


def squeeze_excite(views: Column, width: int, tables: Mapping[str, np.ndarray]) -> Column:
    """Sum of the views (an array of vectors), each times a weight between 0 and 1 that is worked out from the means of all views.

    The means pass a narrow rectified layer (`squeeze_w`, `squeeze_b`) and a logistic one with an output a view (`excite_w`, `excite_b`).
    """
    def layer(x: Column, name: str, activation) -> Column:
        w, b = tables[f"{name}_w"], tables[f"{name}_b"][0]
        return F.array(*[activation(_dot(x, F.array(*[F.lit(float(v)) for v in w[:, k]])) + float(b[k])) for k in range(w.shape[1])])

    def merged(v: Column) -> Column:
        means = F.transform(v, lambda one: _sum(one) / width)
        gates = layer(layer(means, "squeeze", relu), "excite", lambda c: 1 / (1 + F.exp(-c)))
        # Weights and views are bound together once, as the only element of an array.
        scaled = F.transform(F.array(gates), lambda g: F.zip_with(v, g, lambda one, s: F.transform(one, lambda t: t * s)))[0]
        return F.aggregate(scaled, F.array_repeat(F.lit(0.0), width), lambda a, one: F.zip_with(a, one, lambda p, q: p + q))

    return F.transform(F.array(views), merged)[0]


def zero_share(v: Column) -> tuple[Column, Column]:
    return F.size(v), F.size(F.filter(v, lambda t: t == 0.0))


def prune_mask(gates: DataFrame, keep_ratio: float, group: Sequence[str] = ()) -> DataFrame:
    """keep = 1 for pairs whose gate is at least the m-th largest (m = floor(pairs * ratio)); ties all stay."""
    from pyspark.sql import Window

    w = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    n = F.count(F.lit(1)).over(w)
    m = F.floor(n * F.lit(float(keep_ratio))).cast("int")
    ordered = (Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))).orderBy(F.col("gate").desc())
    out = gates.select("*", m.alias("_m"), F.row_number().over(ordered).alias("_rn"))
    cut = F.max(F.when(F.col("_rn") == F.col("_m"), F.col("gate"))).over(w)
    out = out.select("*", cut.alias("_cut"))
    return out.select(*gates.columns, "_m", (F.col("gate") >= F.col("_cut")).cast("int").alias("keep"))
