"""NumPy forward passes of the click models, applied to one Arrow batch of examples at a time.

Input of every kernel: X, a [batch, fields * width] matrix of flattened (field-major) embeddings, `lin`, the
per-example wide term (zeros when a model has none), and P, the model's dense tables by name. Output: the logit
per example. Batch normalisation uses the statistics stored with the model, dropout is off.
The module travels to Python workers by value.
"""

from __future__ import annotations

import sys

import numpy as np

from ctrkit.operators.networks import SparseBlock

try:
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except Exception:
    pass


# Abramowitz and Stegun 7.1.26 coefficients for erf (absolute error below 1.5e-7).
ERF_P = 0.3275911
ERF_A = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def erf(x: np.ndarray) -> np.ndarray:
    s = np.sign(x)
    a = np.abs(x)
    t = 1.0 / (1.0 + ERF_P * a)
    poly = t * (ERF_A[0] + t * (ERF_A[1] + t * (ERF_A[2] + t * (ERF_A[3] + t * ERF_A[4]))))
    return s * (1.0 - poly * np.exp(-a * a))


def gelu(x: np.ndarray) -> np.ndarray:
    return 0.5 * x * (1.0 + erf(x / np.sqrt(2.0)))


def relu(x: np.ndarray) -> np.ndarray:
    return np.maximum(x, 0.0)


def layer_norm(x: np.ndarray, eps: float = 1e-3) -> np.ndarray:
    mu = x.mean(axis=-1, keepdims=True)
    var = x.var(axis=-1, keepdims=True)
    return (x - mu) / np.sqrt(var + eps)


def batch_norm(x: np.ndarray, P: dict, name: str, eps: float = 1e-3) -> np.ndarray:
    """Standardise the last axis by the table `<name>_norm`, whose rows are mean, variance, scale and shift."""
    mean, var, scale, shift = P[f"{name}_norm"]
    return (x - mean) / np.sqrt(var + eps) * scale + shift


def softmax(x: np.ndarray, axis: int = -1) -> np.ndarray:
    z = x - x.max(axis=axis, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=axis, keepdims=True)


def dense(x: np.ndarray, P: dict, name: str) -> np.ndarray:
    out = x @ P[f"{name}_w"]
    b = P.get(f"{name}_b")
    return out + b[0] if b is not None else out


def mlp(x: np.ndarray, P: dict, prefix: str, depth: int, bn: bool = False, act=relu) -> np.ndarray:
    for i in range(depth):
        x = act(dense(x, P, f"{prefix}{i}"))
        if bn:
            x = batch_norm(x, P, f"{prefix}{i}")
    return x


def pair_dots(E: np.ndarray) -> np.ndarray:
    n = E.shape[1]
    i, j = np.triu_indices(n, k=1)
    return np.einsum("bpd,bpd->bp", E[:, i, :], E[:, j, :])


def view_positions(total: int, width: int, block: int, view: int) -> np.ndarray:
    rng = np.random.RandomState(1000 * block + view)
    out = []
    while len(out) < width:
        out.extend(rng.permutation(total).tolist())
    return np.array(out[:width])


# ---------------------------------------------------------------------------------------------------------------
# Models. Each takes (X, lin, P, cfg) and returns logits.


def cross_net(X, lin, P, cfg):
    x = X
    for layer in range(cfg["cross_layers"]):
        x = X * dense(x, P, f"cross{layer}") + x
    if cfg["stacked"]:
        return dense(mlp(x, P, "deep", cfg["deep_layers"]), P, "head")[:, 0]
    deep = mlp(X, P, "deep", cfg["deep_layers"])
    return dense(np.concatenate([x, deep], axis=1), P, "head")[:, 0]


def cross_mixture(X, lin, P, cfg):
    x0 = X
    x = X
    for layer in range(cfg["cross_layers"]):
        gates = softmax(x @ P[f"gate{layer}_w"])
        mixed = np.zeros_like(x)
        for e in range(cfg["experts"]):
            low = (x @ P[f"v{layer}_{e}"]) @ P[f"c{layer}_{e}"]
            mixed += gates[:, e:e + 1] * (low @ P[f"u{layer}_{e}"].T)
        x = x0 * (mixed + P[f"bias{layer}"][0]) + x
    deep = mlp(x0, P, "deep", cfg["deep_layers"])
    return dense(np.concatenate([x, deep], axis=1), P, "head")[:, 0]


def attention(X, lin, P, cfg):
    B = X.shape[0]
    F_, d, H, U = cfg["fields"], cfg["width"], cfg["heads"], cfg["units"]
    E = X.reshape(B, F_, d)
    for blk in range(cfg["blocks"]):
        q, k, v, r = (relu(dense(E, P, f"{n}{blk}")) for n in ("q", "k", "v", "r"))
        # Heads are contiguous runs of the flattened field x unit matrix (a reshape without a transpose).
        qh, kh, vh = (t.reshape(B, H, F_, U // H) for t in (q, k, v))
        att = softmax(qh @ kh.transpose(0, 1, 3, 2) / np.sqrt(U // H))
        o = (att @ vh).reshape(B, F_, U)
        E = layer_norm(relu(o + r), eps=1e-8)
    return dense(E.reshape(B, -1), P, "head")[:, 0]


def log_network(X, lin, P, cfg):
    B = X.shape[0]
    E = X.reshape(B, cfg["fields"], -1)
    first, second = E[:, :, :cfg["width"]], E[:, :, cfg["width"]:]
    L = batch_norm(np.log(np.maximum(np.abs(first), 1e-5)), P, "log")
    Z = np.einsum("bfd,fn->bnd", L, P["log_w"])
    h = batch_norm(np.exp(Z), P, "exp").reshape(B, -1)
    out = dense(mlp(h, P, "deep", cfg["deep_layers"], bn=True), P, "head")
    if not cfg["fused"]:
        return out[:, 0]
    # The second embedding table has a deep net of its own; one more layer weighs the two logits.
    other = dense(mlp(second.reshape(B, -1), P, "second", cfg["deep_layers"], bn=True), P, "second_head")
    return dense(np.concatenate([out, other], axis=1), P, "fusion")[:, 0]


def gated_pairs(X, lin, P, cfg):
    B = X.shape[0]
    E = X.reshape(B, cfg["fields"], cfg["width"])
    pairs = batch_norm(pair_dots(E), P, "pairs") * (P["gates"][0] * P["mask"][0])
    deep = dense(mlp(X, P, "deep", cfg["deep_layers"]), P, "deep_out")[:, 0]
    s = lin + pairs.sum(axis=1) + deep
    return s * P["head_w"][0, 0] + P["head_b"][0, 0]


def stacked_fm(X, lin, P, cfg):
    B = X.shape[0]
    Xl = X.reshape(B, cfg["fields"], cfg["width"])
    for layer in range(cfg["layers"]):
        n = Xl.shape[1]
        proj = np.einsum("bnd,nk->bdk", Xl, P[f"y{layer}"])       # X^T Y, then X (X^T Y)
        inter = np.einsum("bnd,bdk->bnk", Xl, proj).reshape(B, -1)
        a = relu(dense(mlp(layer_norm(inter), P, f"fmb{layer}_", 1), P, f"fmb{layer}_out"))
        a = a.reshape(B, cfg["fmb"], cfg["width"])
        b = np.einsum("bnd,nl->bld", Xl, P[f"lcb{layer}"])
        out = np.concatenate([a, b], axis=1)
        res = Xl if n == out.shape[1] else np.einsum("bnd,nm->bmd", Xl, P[f"res{layer}"])
        Xl = layer_norm(out + res)
    h = mlp(Xl.reshape(B, -1), P, "head_mlp", 2, bn=True)
    return dense(h, P, "head")[:, 0]


def token_mixer(X, lin, P, cfg):
    B = X.shape[0]
    T, Dh = cfg["tokens"], cfg["hidden"]
    tok = X.reshape(B, T, -1)
    h = np.stack([tok[:, t, :] @ P[f"tok{t}_w"] + P[f"tok{t}_b"][0] for t in range(T)], axis=1)
    for blk in range(cfg["blocks"]):
        mixed = h.reshape(B, T, T, Dh // T).transpose(0, 2, 1, 3).reshape(B, T, Dh)
        h = layer_norm(h + mixed)
        ff = np.stack([dense(gelu(dense(h[:, t, :], P, f"ff{blk}_{t}_up")), P, f"ff{blk}_{t}_down") for t in range(T)], axis=1)
        h = layer_norm(h + ff)
    pooled = h.mean(axis=1)
    return dense(relu(dense(pooled, P, "top")), P, "head")[:, 0]


def static_sparse(X, lin, P, cfg):
    x = batch_norm(X, P, "input")
    views = None
    for blk in range(cfg["blocks"]):
        total = x.shape[1]
        views = []
        for v in range(cfg["views"]):
            g = x[:, view_positions(total, cfg["view_width"], blk + 1, v)]
            h = gelu(dense(g, P, f"b{blk}v{v}_0"))
            h = gelu(dense(h, P, f"b{blk}v{v}_1"))
            views.append(layer_norm(h + g))
        x = np.concatenate(views, axis=1)
    pooled = np.mean(views, axis=0)
    return dense(relu(dense(pooled, P, "top")), P, "head")[:, 0]


def dynamic_sparse(X, lin, P, cfg):
    """Blocks of sparse views as they are trained: inhibition and scales come from the stored model."""
    x = batch_norm(X, P, "input")
    for block in range(1, cfg["blocks"] + 1):
        views = SparseBlock(x, P, block, cfg["views"]).out
        x = views.transpose(1, 0, 2).reshape(len(x), -1)
    return (views.mean(axis=0) @ P["D"] + P["d"])[:, 0]


def topk_sparse(X, lin, P, cfg):
    x = batch_norm(X, P, "input")
    views = []
    for v in range(cfg["views"]):
        z = x @ P[f"in{v}"]
        top = -np.sort(-z, axis=1)[:, :cfg["k"]]
        views.append(layer_norm(gelu(dense(top, P, f"d{v}")), eps=1e-6))
    fused = np.mean(views, axis=0)
    return dense(fused, P, "head")[:, 0]


KERNELS = {
    "cross": cross_net, "cross_stacked": cross_net, "cross_mixture": cross_mixture, "attention": attention,
    "log_network": log_network, "log_network_fused": log_network, "gated_pairs": gated_pairs, "stacked_fm": stacked_fm, "token_mixer": token_mixer,
    "static_sparse": static_sparse, "dynamic_sparse": dynamic_sparse, "topk_sparse": topk_sparse,
}
