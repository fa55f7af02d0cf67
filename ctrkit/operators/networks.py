"""Click models that can be trained: their logits and gradients for a batch of examples.

Every feature has one row of weights, its linear weight first and then its factors. A network gets these rows for each field of
each example, next to its own small dense tables, and returns the logits with a function that turns their errors into gradients.
A network that normalises over the whole step's examples says which sums it needs for that, pass by pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np

from ctrkit.operators.weights import stand_in_matrix

NORM_EPS = 1e-3
VIEW_EPS = 1e-6


class Batch(NamedTuple):
    rows: np.ndarray  # example x field x (1 + factors)
    values: np.ndarray  # example x field
    labels: np.ndarray
    dense: dict[str, np.ndarray]
    means: list[np.ndarray]  # what the passes so far have summed up, for each example of the step


Gradients = tuple[np.ndarray, dict[str, np.ndarray]]


@dataclass(frozen=True)
class Network:
    forward: Callable[[Batch], tuple[np.ndarray, Callable[[np.ndarray], Gradients]]]
    factors: int
    dense: dict[str, np.ndarray] = field(default_factory=dict)  # starting values
    passes: tuple[Callable[[Batch], np.ndarray], ...] = ()
    #: How many of the passes are needed for logits alone.
    norm_passes: int = 0


def errors(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(logits, -700, 700))) - labels


def _wide(b: Batch):
    def back(error: np.ndarray) -> Gradients:
        rows = np.zeros_like(b.rows)
        rows[..., 0] = error[:, None] * b.values
        return rows, {}

    return (b.rows[..., 0] * b.values).sum(axis=1), back


def _factors(b: Batch) -> np.ndarray:
    return b.rows[..., 1:] * b.values[..., None]


def _pairwise(b: Batch):
    """The linear part and, for each pair of fields, the product of their factors."""
    linear, back_linear = _wide(b)
    e = _factors(b)
    total = e.sum(axis=1)

    def back(error: np.ndarray) -> Gradients:
        rows, _ = back_linear(error)
        rows[..., 1:] = (error[:, None] * b.values)[..., None] * (total[:, None] - e)
        return rows, {}

    return linear + 0.5 * ((total ** 2).sum(axis=1) - (e ** 2).sum(axis=(1, 2))), back


def _deep(b: Batch):
    """The pairwise model next to a hidden layer over all factors."""
    logits, back_pairs = _pairwise(b)
    x = _factors(b).reshape(len(b.values), -1)
    hidden = x @ b.dense["dense_0"] + b.dense["bias_0"]
    active = np.maximum(hidden, 0)

    def back(error: np.ndarray) -> Gradients:
        rows, _ = back_pairs(error)
        d_hidden = error[:, None] * b.dense["dense_1"][:, 0] * (hidden > 0)
        d_x = (d_hidden @ b.dense["dense_0"].T).reshape(*b.values.shape, -1)
        rows[..., 1:] += d_x * b.values[..., None]
        return rows, {"dense_0": x.T @ d_hidden, "bias_0": d_hidden.sum(axis=0)[None], "dense_1": (active.T @ error)[:, None],
                      "bias_1": error.sum().reshape(1, 1)}

    return logits + (active @ b.dense["dense_1"] + b.dense["bias_1"])[:, 0], back


def wide(factors: int = 0) -> Network:
    """A weight for each feature, times its value."""
    return Network(_wide, factors)


def pairwise(factors: int = 4) -> Network:
    """A factorisation machine: the wide model, and the product of the factors of each two fields."""
    return Network(_pairwise, factors)


def deep(n_fields: int, factors: int = 4, hidden: int = 4) -> Network:
    """The factorisation machine next to a network with one hidden layer."""
    return Network(_deep, factors, {
        "dense_0": stand_in_matrix("dense_0", n_fields * factors, hidden), "bias_0": np.zeros((1, hidden)),
        "dense_1": stand_in_matrix("dense_1", hidden, 1), "bias_1": np.zeros((1, 1))})


def _products(b: Batch, pairs: np.ndarray) -> np.ndarray:
    e = _factors(b)
    return np.einsum("npd,npd->np", e[:, pairs[:, 0]], e[:, pairs[:, 1]])


def _moments(x: np.ndarray) -> np.ndarray:
    return np.concatenate([x.sum(axis=0), (x * x).sum(axis=0)])


def _standardised(x: np.ndarray, moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """`x` by its mean and population variance, and what it was divided by. `moments` are the means of x and of its square."""
    mean, square = moments.reshape(2, -1)
    scale = np.sqrt(np.maximum(square - mean ** 2, 0) + NORM_EPS)
    return (x - mean) / scale, scale


def _gated(b: Batch, pairs: np.ndarray):
    linear, back_linear = _wide(b)
    gates = b.dense["gates"][:, 0]
    s, scale = _standardised(_products(b, pairs), b.means[0])

    def back(error: np.ndarray) -> Gradients:
        rows, _ = back_linear(error)
        # The statistics depend on every example, so each one's gradient loses the part that all share.
        shared, shared_s = b.means[1][0], b.means[1][1:]
        d_z = gates / scale * (error[:, None] - shared - s * shared_s)
        between = np.zeros((len(s), b.values.shape[1], b.values.shape[1]))
        between[:, pairs[:, 0], pairs[:, 1]] = between[:, pairs[:, 1], pairs[:, 0]] = d_z
        rows[..., 1:] = between @ _factors(b) * b.values[..., None]
        return rows, {"gates": (s.T @ error)[:, None]}

    return linear + s @ gates, back


def _gate_moments(b: Batch, pairs: np.ndarray) -> np.ndarray:
    return _moments(_products(b, pairs))


def _gate_errors(b: Batch, pairs: np.ndarray) -> np.ndarray:
    error = errors(_gated(b, pairs)[0], b.labels)
    s, _ = _standardised(_products(b, pairs), b.means[0])
    return np.concatenate([[error.sum()], error @ s])


def gated(n_fields: int, factors: int = 4, pairs: Sequence[tuple[int, int]] | None = None, start: float = 0.6) -> Network:
    """The wide model, and for each pair of fields a learned gate times the standardised product of their factors."""
    kept = np.array(list(combinations(range(n_fields), 2)) if pairs is None else pairs, dtype=int).reshape(-1, 2)
    return Network(partial(_gated, pairs=kept), factors, {"gates": np.full((len(kept), 1), start)},
                   (partial(_gate_moments, pairs=kept), partial(_gate_errors, pairs=kept)), 1)


def _erf(x: np.ndarray) -> np.ndarray:
    return np.frompyfunc(math.erf, 1, 1)(x).astype(float)


class SparseBlock:
    """One block of sparse views for a batch: `out` and, after `back`, the gradients of its tables.

    A view projects the input, keeps what stands out of its own mean after several rounds, times a second projection of the input,
    adds a small dense layer and normalises the result.
    """

    def __init__(self, x: np.ndarray, dense: dict[str, np.ndarray], block: int, views: int):
        def table(name: str) -> np.ndarray:
            return np.stack([dense[f"{name}_{block}_{v}"] for v in range(views)])

        self.x, self.block = x, block
        self.a, self.b, self.c, self.alphas, self.gammas, self.factor = map(table, ("A", "B", "C", "alphas", "gammas", "factor"))
        z = np.einsum("nd,vdk->vnk", x, self.a, optimize=True)
        self.kept, self.means, self.open = np.maximum(z, 0), [], [z > 0]
        for alpha in self.alphas[:, 0].T:
            mean = self.kept.mean(axis=2, keepdims=True)
            left = self.kept - alpha[:, None, None] * mean
            self.kept = np.maximum(left, 0)
            self.means.append(mean)
            self.open.append(left > 0)
        self.s = self.gammas * self.kept
        self.y = np.einsum("nd,vdk->vnk", x, self.b, optimize=True)
        self.t = self.s * self.y
        self.u = self.t @ self.c + table("c")
        self.share = 0.5 * (1 + _erf(self.u / math.sqrt(2)))
        r = self.t + self.u * self.share
        centred = r - r.mean(axis=2, keepdims=True)
        self.scale = np.sqrt((centred ** 2).mean(axis=2, keepdims=True) + VIEW_EPS)
        self.normal = centred / self.scale
        self.out = self.factor * self.normal + table("shift")

    def back(self, g: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """The gradient of the input and of each table, from that of `out` (view x example x width)."""
        found = {"factor": (g * self.normal).sum(axis=1, keepdims=True), "shift": g.sum(axis=1, keepdims=True)}
        g = g * self.factor
        g = (g - g.mean(axis=2, keepdims=True) - self.normal * (g * self.normal).mean(axis=2, keepdims=True)) / self.scale
        d_u = g * (self.share + self.u * np.exp(-0.5 * self.u ** 2) / math.sqrt(2 * math.pi))
        found |= {"C": self.t.transpose(0, 2, 1) @ d_u, "c": d_u.sum(axis=1, keepdims=True)}
        d_t = g + d_u @ self.c.transpose(0, 2, 1)
        d_s, d_y = d_t * self.y, d_t * self.s
        found["gammas"] = (d_s * self.kept).sum(axis=1, keepdims=True)
        d_kept, d_alphas = d_s * self.gammas, []
        for alpha, mean, is_open in zip(self.alphas[:, 0].T[::-1], self.means[::-1], self.open[:0:-1]):
            d_kept = d_kept * is_open
            d_alphas.append(-(d_kept * mean).sum(axis=(1, 2)))
            d_kept = d_kept - alpha[:, None, None] * d_kept.mean(axis=2, keepdims=True)
        found["alphas"] = np.stack(d_alphas[::-1], axis=1)[:, None]
        d_z = d_kept * self.open[0]
        found |= {"A": np.einsum("nd,vnk->vdk", self.x, d_z, optimize=True), "B": np.einsum("nd,vnk->vdk", self.x, d_y, optimize=True)}
        d_x = np.einsum("vnk,vdk->nd", d_z, self.a, optimize=True) + np.einsum("vnk,vdk->nd", d_y, self.b, optimize=True)
        return d_x, {f"{name}_{self.block}_{v}": t for name, tables in found.items() for v, t in enumerate(tables)}


def _sparse_layers(b: Batch, blocks: int, views: int):
    """The logits, the standardised embeddings with their scale, the blocks, and the way back to the standardised embeddings."""
    e = _factors(b)
    mean, square = b.means[0].reshape(2, -1)
    scale = np.sqrt(np.maximum(square - mean ** 2, 0) + NORM_EPS)
    normal = (e - mean) / scale
    x = (normal * b.dense["input_factor"] + b.dense["input_shift"]).reshape(len(e), -1)
    layers: list[SparseBlock] = []
    for block in range(1, blocks + 1):
        layers.append(SparseBlock(x, b.dense, block, views))
        x = layers[-1].out.transpose(1, 0, 2).reshape(len(e), -1)
    pooled = layers[-1].out.mean(axis=0)
    logits = (pooled @ b.dense["D"] + b.dense["d"])[:, 0]

    def back(error: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        found = {"D": pooled.T @ error[:, None], "d": error.sum().reshape(1, 1)}
        g = np.repeat((error[:, None] * b.dense["D"][:, 0] / views)[None], views, axis=0)
        for layer in reversed(layers):
            d_x, tables = layer.back(g)
            found |= tables
            g = d_x.reshape(len(e), views, -1).transpose(1, 0, 2) if layer is not layers[0] else d_x.reshape(e.shape)
        found |= {"input_factor": (g * normal).sum(axis=(0, 1))[None], "input_shift": g.sum(axis=(0, 1))[None]}
        return g * b.dense["input_factor"], found

    return logits, normal, scale, layers, back


def _sparse(b: Batch, blocks: int, views: int):
    logits, normal, scale, _, back_layers = _sparse_layers(b, blocks, views)

    def back(error: np.ndarray) -> Gradients:
        g, found = back_layers(error)
        shared, shared_normal = b.means[1][:2 * len(scale)].reshape(2, -1)
        rows = np.zeros_like(b.rows)
        rows[..., 1:] = (g - shared - normal * shared_normal) / scale * b.values[..., None]
        return rows, found

    return logits, back


def _embedding_moments(b: Batch) -> np.ndarray:
    e = _factors(b)
    return _moments(e.reshape(-1, e.shape[2])) / e.shape[1]


def _sparse_errors(b: Batch, blocks: int, views: int) -> np.ndarray:
    """What the gradients of all embeddings share, and the zeros of each view."""
    logits, normal, _, layers, back = _sparse_layers(b, blocks, views)
    g, _ = back(errors(logits, b.labels))
    shared = np.concatenate([g.sum(axis=(0, 1)), (g * normal).sum(axis=(0, 1))]) / normal.shape[1]
    return np.concatenate([shared, *[(layer.s == 0).mean(axis=2).sum(axis=1) for layer in layers]])


def sparse(n_fields: int, factors: int = 4, blocks: int = 2, views: int = 8, width: int = 8, rounds: int = 5,
           alpha: float = 0.1) -> Network:
    """Stacked blocks of sparse views of the embeddings, each with its own learned inhibition (`alphas`) and scales (`gammas`)."""
    dense = {"input_factor": np.ones((1, factors)), "input_shift": np.zeros((1, factors)), "D": stand_in_matrix("D", width, 1),
             "d": np.zeros((1, 1))}
    for block in range(1, blocks + 1):
        inputs = n_fields * factors if block == 1 else views * width
        for at in (f"{block}_{view}" for view in range(views)):
            dense |= {f"{name}_{at}": stand_in_matrix(f"{name}_{at}", n, width) for name, n in (("A", inputs), ("B", inputs), ("C", width))}
            dense |= {f"c_{at}": np.zeros((1, width)), f"alphas_{at}": np.full((1, rounds), alpha), f"gammas_{at}": np.ones((1, width)),
                      f"factor_{at}": np.ones((1, width)), f"shift_{at}": np.zeros((1, width))}
    return Network(partial(_sparse, blocks=blocks, views=views), factors, dense,
                   (_embedding_moments, partial(_sparse_errors, blocks=blocks, views=views)), 1)
