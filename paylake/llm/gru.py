"""A small bidirectional gated recurrent network with attention pooling, in numpy.

Each step reads an embedding of a word and one of a character n-gram. The
outputs of both directions are pooled by learned attention to one probability.
"""

from __future__ import annotations

import numpy as np

Params = dict[str, np.ndarray]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def new_params(word_scores: np.ndarray, gram_scores: np.ndarray, size: int = 4, hidden: int = 8, seed: int = 3) -> Params:
    """Random weights; the first value of every embedding starts as the given score."""
    rng = np.random.default_rng(seed)
    normal = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
    p = {"words": rng.normal(0, 0.05, (len(word_scores), size)).astype(np.float32), "grams": rng.normal(0, 0.05, (len(gram_scores), size)).astype(np.float32)}
    p["words"][:, 0], p["grams"][:, 0] = word_scores, gram_scores
    for d in "fb":
        p |= {f"{d}_in": normal(2 * size, 3 * hidden), f"{d}_rec": normal(hidden, 3 * hidden), f"{d}_bias": np.zeros(3 * hidden, np.float32)}
    return p | {"attend": normal(2 * hidden), "out": normal(2 * hidden), "out_bias": np.zeros(1, np.float32)}


def run_direction(p: Params, d: str, gates: np.ndarray, mask: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States after each step of direction ``d`` (f or b); steps without a word leave the state as it is."""
    steps, n, h3 = gates.shape
    h = h3 // 3
    state, states = np.zeros((n, h), np.float32), np.empty((steps, n, h), np.float32)
    for t in range(steps) if d == "f" else reversed(range(steps)):
        rec = state @ p[f"{d}_rec"]
        zr = sigmoid(gates[t, :, :2 * h] + rec[:, :2 * h])
        z, r = zr[:, :h] * mask[t][:, None], zr[:, h:]
        c = np.tanh(gates[t, :, 2 * h:] + r * rec[:, 2 * h:])
        if keep is not None:
            keep.append((t, state, z, r, c, rec[:, 2 * h:], zr[:, :h]))
        state = state + z * (c - state)
        states[t] = state
    return states


def pool(p: Params, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Attention weights, pooled state and logit of each row."""
    score = np.where(mask > 0, states @ p["attend"], -1e9)
    weight = np.exp(score - score.max(0)) * np.maximum(mask, 1e-9)
    weight /= weight.sum(0)
    pooled = np.einsum("tn,tnh->nh", weight, states)
    return weight, pooled, pooled @ p["out"] + p["out_bias"]


def gradients(p: Params, words: np.ndarray, grams: np.ndarray, mask: np.ndarray, label: np.ndarray) -> Params:
    """Gradients of the mean log loss for windows of shape (steps, rows)."""
    x = np.concatenate([p["words"][words], p["grams"][grams]], 2)
    kept: dict[str, list] = {"f": [], "b": []}
    sides = [run_direction(p, d, x @ p[f"{d}_in"] + p[f"{d}_bias"], mask, kept[d]) for d in "fb"]
    states = np.concatenate(sides, 2)
    weight, pooled, logit = pool(p, states, mask)
    g: Params = {}
    dlogit = (sigmoid(logit) - label) / len(label)
    g["out"], g["out_bias"] = pooled.T @ dlogit, dlogit.sum(keepdims=True)
    dpooled = dlogit[:, None] * p["out"]
    dweight = np.einsum("nh,tnh->tn", dpooled, states)
    dscore = weight * (dweight - (weight * dweight).sum(0))
    dstates = weight[:, :, None] * dpooled + dscore[:, :, None] * p["attend"]
    g["attend"] = np.einsum("tn,tnh->h", dscore, states)
    h, dx = states.shape[2] // 2, np.zeros_like(x)
    for k, d in enumerate("fb"):
        rec, dstate, dgates = p[f"{d}_rec"], np.zeros_like(sides[k][0]), np.zeros((*mask.shape, 3 * h), np.float32)
        g[f"{d}_rec"] = np.zeros_like(rec)
        for t, before, z, r, c, rec_c, z_open in reversed(kept[d]):
            dstate = dstate + dstates[t, :, k * h:(k + 1) * h]
            dc = dstate * z * (1 - c * c)
            dz = dstate * (c - before) * mask[t][:, None] * z_open * (1 - z_open)
            dr = dc * rec_c * r * (1 - r)
            dgates[t] = np.concatenate([dz, dr, dc], 1)
            drec = np.concatenate([dz, dr, dc * r], 1)
            g[f"{d}_rec"] += before.T @ drec
            dstate = dstate * (1 - z) + drec @ rec.T
        g[f"{d}_in"], g[f"{d}_bias"] = np.einsum("tnx,tng->xg", x, dgates), dgates.sum((0, 1))
        dx += dgates @ p[f"{d}_in"].T
    size = p["words"].shape[1]
    for name, ids, part in (("words", words, dx[:, :, :size]), ("grams", grams, dx[:, :, size:])):
        g[name] = np.zeros_like(p[name])
        np.add.at(g[name], ids, part)
    return g


class Adam:
    def __init__(self, p: Params, rate: float) -> None:
        self.p, self.rate, self.n = p, rate, 0
        self.m, self.v = ({k: np.zeros_like(x) for k, x in p.items()} for _ in range(2))

    def step(self, g: Params) -> None:
        self.n += 1
        for k, x in g.items():
            self.m[k] += 0.1 * (x - self.m[k])
            self.v[k] += 0.001 * (x * x - self.v[k])
            self.p[k] -= self.rate * (self.m[k] / (1 - 0.9 ** self.n)) / (np.sqrt(self.v[k] / (1 - 0.999 ** self.n)) + 1e-8)
