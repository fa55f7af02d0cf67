"""Every scoring model against its formula in plain Python, one example at a time, with random weights and statistics."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ctrkit.operators import kernels
from ctrkit.operators.features import view_indices
from ctrkit.plans.models import _model_specs

FIELDS, WIDTH = 11, 4


def times(v, matrix):
    return [sum(a * row[j] for a, row in zip(v, matrix)) for j in range(len(matrix[0]))]


def dense(v, P, name):
    return [a + b for a, b in zip(times(v, P[f"{name}_w"]), P[f"{name}_b"][0])]


def relu(v):
    return [max(0.0, a) for a in v]


def gelu(v):
    return [a * (1 + math.erf(a / math.sqrt(2))) / 2 for a in v]


def stored_norm(v, P, name):
    mean, var, scale, shift = P[f"{name}_norm"]
    return [(a - mean[i]) / math.sqrt(var[i] + 1e-3) * scale[i] + shift[i] for i, a in enumerate(v)]


def own_norm(v, eps=1e-3):
    mean = sum(v) / len(v)
    return [(a - mean) / math.sqrt(sum((b - mean) ** 2 for b in v) / len(v) + eps) for a in v]


def softmax(v):
    return [math.exp(a) / sum(map(math.exp, v)) for a in v]


def plus(*vectors):
    return [sum(a) for a in zip(*vectors)]


def deep(v, P, name, depth, bn=False):
    for i in range(depth):
        v = relu(dense(v, P, f"{name}{i}"))
        v = stored_norm(v, P, f"{name}{i}") if bn else v
    return v


def by_field(x, width=WIDTH):
    return [x[i:i + width] for i in range(0, len(x), width)]


def cross(x, P, stacked=False):
    out = x
    for layer in range(2):
        out = [a * b + c for a, b, c in zip(x, dense(out, P, f"cross{layer}"), out)]
    return dense(deep(out, P, "deep", 2) if stacked else out + deep(x, P, "deep", 2), P, "head")[0]


def cross_mixture(x, P):
    out = x
    for layer in range(2):
        gates = softmax(times(out, P[f"gate{layer}_w"]))
        mixed = list(P[f"bias{layer}"][0])
        for e, gate in enumerate(gates):
            low = times(times(out, P[f"v{layer}_{e}"]), P[f"c{layer}_{e}"])
            mixed = [m + gate * sum(a * b for a, b in zip(low, row)) for m, row in zip(mixed, P[f"u{layer}_{e}"])]
        out = [a * b + c for a, b, c in zip(x, mixed, out)]
    return dense(out + deep(x, P, "deep", 2), P, "head")[0]


def attention(x, P):
    rows = by_field(x)
    for block in range(3):
        q, k, v, r = ([relu(dense(e, P, f"{n}{block}")) for e in rows] for n in "qkvr")
        heads = [[by_field(sum(m, [])[h * 44:(h + 1) * 44]) for m in (q, k, v)] for h in range(2)]
        mixed = []
        for hq, hk, hv in heads:
            for a in hq:
                weights = softmax([sum(s * t for s, t in zip(a, b)) / 2 for b in hk])
                mixed += [sum(w * b[c] for w, b in zip(weights, hv)) for c in range(4)]
        rows = [own_norm(relu(plus(o, s)), 1e-8) for o, s in zip(by_field(mixed, 8), r)]
    return dense(sum(rows, []), P, "head")[0]


def log_network(x, P, fused=False):
    rows = by_field(x, 2 * WIDTH if fused else WIDTH)
    logs = [stored_norm([math.log(max(abs(a), 1e-5)) for a in e[:WIDTH]], P, "log") for e in rows]
    neurons = []
    for n in range(5):
        neurons += stored_norm([math.exp(sum(e[c] * P["log_w"][f][n] for f, e in enumerate(logs))) for c in range(WIDTH)], P, "exp")
    out = dense(deep(neurons, P, "deep", 3, bn=True), P, "head")
    if not fused:
        return out[0]
    second = dense(deep(sum((e[WIDTH:] for e in rows), []), P, "second", 3, bn=True), P, "second_head")
    return dense(out + second, P, "fusion")[0]


def gated_pairs(x, P):
    rows = by_field(x)
    dots = [sum(a * b for a, b in zip(rows[i], rows[j])) for i in range(FIELDS) for j in range(i + 1, FIELDS)]
    gated = sum(d * g * m for d, g, m in zip(stored_norm(dots, P, "pairs"), P["gates"][0], P["mask"][0]))
    total = 0.25 + gated + dense(deep(x, P, "deep", 3), P, "deep_out")[0]
    return total * P["head_w"][0][0] + P["head_b"][0][0]


def stacked_fm(x, P):
    rows = by_field(x)
    for layer in range(2):
        dots = [[sum(a * b for a, b in zip(e, o)) for o in rows] for e in rows]
        inter = own_norm(sum((times(d, P[f"y{layer}"]) for d in dots), []))
        made = by_field(relu(dense(relu(dense(inter, P, f"fmb{layer}_0")), P, f"fmb{layer}_out")))
        columns = list(map(list, zip(*rows)))

        def mixed(name):
            return list(map(list, zip(*(times(c, P[name]) for c in columns))))

        out = made + mixed(f"lcb{layer}")
        rows = [own_norm(plus(a, b)) for a, b in zip(out, mixed("res0") if layer == 0 else rows)]
    return dense(deep(sum(rows, []), P, "head_mlp", 2, bn=True), P, "head")[0]


def token_mixer(x, P):
    h = [dense(t, P, f"tok{i}") for i, t in enumerate(by_field(x, 11))]
    for block in range(2):
        mixed = [sum((t[2 * i:2 * i + 2] for t in h), []) for i in range(4)]
        h = [own_norm(plus(a, b)) for a, b in zip(h, mixed)]
        h = [own_norm(plus(t, dense(gelu(dense(t, P, f"ff{block}_{i}_up")), P, f"ff{block}_{i}_down"))) for i, t in enumerate(h)]
    return dense(relu(dense([a / 4 for a in plus(*h)], P, "top")), P, "head")[0]


def static_sparse(x, P):
    x = stored_norm(x, P, "input")
    for block in range(2):
        views = []
        for v in range(4):
            seen = [x[i] for i in view_indices(len(x), 16, block + 1, v)]
            hidden = gelu(dense(gelu(dense(seen, P, f"b{block}v{v}_0")), P, f"b{block}v{v}_1"))
            views.append(own_norm(plus(hidden, seen)))
        x = sum(views, [])
    return dense(relu(dense([a / 4 for a in plus(*views)], P, "top")), P, "head")[0]


def dynamic_sparse(x, P):
    x = stored_norm(x, P, "input")
    for block in (1, 2):
        views = []
        for v in range(8):
            at = f"{block}_{v}"
            s = relu(times(x, P[f"A_{at}"]))
            for alpha in P[f"alphas_{at}"][0]:
                mean = sum(s) / len(s)
                s = relu([a - alpha * mean for a in s])
            t = [g * a * b for g, a, b in zip(P[f"gammas_{at}"][0], s, times(x, P[f"B_{at}"]))]
            normal = own_norm(plus(t, gelu(plus(times(t, P[f"C_{at}"]), P[f"c_{at}"][0]))), 1e-6)
            views.append([f * a + b for f, a, b in zip(P[f"factor_{at}"][0], normal, P[f"shift_{at}"][0])])
        x = sum(views, [])
    return plus(times([a / 8 for a in plus(*views)], P["D"]), P["d"][0])[0]


def topk_sparse(x, P):
    x = stored_norm(x, P, "input")
    views = [own_norm(gelu(dense(sorted(times(x, P[f"in{v}"]), reverse=True)[:8], P, f"d{v}")), 1e-6) for v in range(4)]
    return dense([a / 4 for a in plus(*views)], P, "head")[0]


FORMULAS = {
    "cross": cross, "cross_stacked": lambda x, P: cross(x, P, stacked=True), "cross_mixture": cross_mixture,
    "attention": attention, "log_network": log_network, "log_network_fused": lambda x, P: log_network(x, P, fused=True),
    "gated_pairs": gated_pairs, "stacked_fm": stacked_fm, "token_mixer": token_mixer, "static_sparse": static_sparse,
    "dynamic_sparse": dynamic_sparse, "topk_sparse": topk_sparse,
}


def test_every_model_has_a_formula():
    assert set(FORMULAS) == set(kernels.KERNELS) == set(_model_specs())


@pytest.mark.parametrize("name", FORMULAS)
def test_model_equals_its_formula(name):
    rng = np.random.default_rng(5)
    config, tables = _model_specs()[name]
    P = {t: rng.normal(size=shape) * 0.4 for t, shape in tables.items()}
    for t in P:
        if t.endswith("_norm"):
            P[t][1] = rng.uniform(0.5, 2, size=P[t].shape[1])
    P["mask"] = np.array([[i % 3 > 0 for i in range(55)]], dtype=float)
    X = rng.normal(size=(5, FIELDS * WIDTH * (2 if config.get("fused") else 1)))
    plain = {t: m.tolist() for t, m in P.items()}
    want = [FORMULAS[name](x, plain) for x in X.tolist()]
    assert kernels.KERNELS[name](X, np.full(5, 0.25), P, config) == pytest.approx(want, rel=1e-4, abs=1e-4)
