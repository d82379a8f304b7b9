"""A small causal self-attention model in numpy: one head, one layer, trained by Adam.

It reads classes of subwords and predicts the class that comes next.
"""

from __future__ import annotations

import numpy as np

CONTEXT, STEP = 32, 24
WIDTH = 16
BATCH = 512
SCORED_TOGETHER = 32
NAMES = ("embed", "place", "query", "key", "value", "mix", "out", "bias")
_MASK = np.triu(np.full((CONTEXT, CONTEXT), -1e9, np.float32), 1)
_EARLIER = np.tril(np.ones((CONTEXT, CONTEXT), np.float32))

Parameters = dict[str, np.ndarray]


def shapes(classes: int) -> dict[str, tuple[int, ...]]:
    square = (WIDTH, WIDTH)
    return dict(zip(NAMES, ((classes, WIDTH), (CONTEXT, WIDTH), square, square, square, square, (WIDTH, classes), (classes,)), strict=True))


def new_parameters(classes: int, seed: int = 0) -> Parameters:
    rng = np.random.default_rng(seed)
    return {k: (rng.standard_normal(s) * (0 if k == "bias" else 0.25)).astype(np.float32) for k, s in shapes(classes).items()}


def flat(p: Parameters) -> np.ndarray:
    return np.concatenate([p[k].ravel() for k in NAMES])


def unflat(values: np.ndarray, classes: int) -> Parameters:
    out, at = {}, 0
    for k, shape in shapes(classes).items():
        size = int(np.prod(shape))
        out[k] = values[at:at + size].reshape(shape).astype(np.float32)
        at += size
    return out


def _softmax(x: np.ndarray) -> np.ndarray:
    x -= x.max(-1, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(-1, keepdims=True)
    return x


def forward(p: Parameters, x: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Chances of each next class after every place of the windows ``x``; later places are masked."""
    h = p["embed"][x] + p["place"]
    q, k, v = h @ p["query"], h @ p["key"], h @ p["value"]
    a = _softmax(q @ k.transpose(0, 2, 1) / np.float32(WIDTH ** 0.5) + _MASK)
    o = a @ v
    z = h + o @ p["mix"]
    return _softmax(z @ p["out"] + p["bias"]), (h, q, k, v, a, o, z)


def log_chances(p: Parameters, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """log10 of the chance that ``forward`` gives each class ``y`` after the places of ``x``.

    Works through few windows at a time, so that all arrays stay in the processor's cache.
    """
    out = np.empty(x.shape, np.float32)
    for i in range(0, len(x), SCORED_TOGETHER):
        part = x[i:i + SCORED_TOGETHER]
        h = p["embed"][part] + p["place"]
        a = (h @ (p["query"] @ p["key"].T / np.float32(WIDTH ** 0.5))) @ h.transpose(0, 2, 1)
        np.exp(np.minimum(a, 80, out=a), out=a)
        a *= _EARLIER
        o = (a @ h) / a.sum(-1, keepdims=True)
        z = h + o @ (p["value"] @ p["mix"])
        logits = z.reshape(-1, WIDTH) @ p["out"] + p["bias"]
        np.minimum(logits, 80, out=logits)
        own = logits[np.arange(len(logits)), y[i:i + SCORED_TOGETHER].ravel()]
        np.exp(logits, out=logits)
        out[i:i + SCORED_TOGETHER] = (own - np.log(logits @ np.ones(logits.shape[1], np.float32))).reshape(part.shape)
    return out / np.float32(np.log(10))


def gradients(p: Parameters, x: np.ndarray, y: np.ndarray, real: np.ndarray) -> Parameters:
    """Slopes of the mean log loss over the places that are ``real``, a few windows at a time as in ``log_chances``."""
    total, places = {k: np.zeros_like(v) for k, v in p.items()}, max(1, real.sum())
    for i in range(0, len(x), SCORED_TOGETHER):
        part = slice(i, i + SCORED_TOGETHER)
        for k, g in _part_gradients(p, x[part], y[part], real[part] / places).items():
            total[k] += g
    return total


def _part_gradients(p: Parameters, x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> Parameters:
    chances, (h, q, k, v, a, o, z) = forward(p, x)
    d = chances
    np.put_along_axis(d, y[..., None], np.take_along_axis(d, y[..., None], -1) - 1, -1)
    d *= weight.astype(np.float32)[..., None]

    def product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.reshape(-1, left.shape[-1]).T @ right.reshape(-1, right.shape[-1])

    g = {"out": product(z, d), "bias": d.sum((0, 1))}
    dz = d @ p["out"].T
    g["mix"] = product(o, dz)
    do = dz @ p["mix"].T
    da = do @ v.transpose(0, 2, 1)
    ds = a * (da - (da * a).sum(-1, keepdims=True)) / np.float32(WIDTH ** 0.5)
    dq, dk, dv = ds @ k, ds.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ do
    g |= {"query": product(h, dq), "key": product(h, dk), "value": product(h, dv)}
    dh = dz + dq @ p["query"].T + dk @ p["key"].T + dv @ p["value"].T
    g["place"] = dh.sum(0)
    g["embed"] = np.zeros_like(p["embed"])
    order = np.argsort(x, None, kind="stable")
    items = x.ravel()[order]
    heads = np.flatnonzero(np.append(True, items[1:] != items[:-1]))
    g["embed"][items[heads]] = np.add.reduceat(dh.reshape(-1, WIDTH)[order], heads)
    return g


class Trainer:
    """Adam steps on batches of windows."""

    def __init__(self, start: Parameters, rate: float):
        self.p, self.rate, self.steps = {k: v.copy() for k, v in start.items()}, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in start.items()}
        self.square = {k: np.zeros_like(v) for k, v in start.items()}

    def step(self, x: np.ndarray, y: np.ndarray, real: np.ndarray) -> None:
        self.steps += 1
        for k, g in gradients(self.p, x, y, real).items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.01 * (g * g - self.square[k])
            m, s = self.mean[k] / (1 - 0.9 ** self.steps), self.square[k] / (1 - 0.99 ** self.steps)
            self.p[k] -= np.float32(self.rate) * m / (np.sqrt(s) + np.float32(1e-8))


def windows(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over sequences that ``starts`` cuts a long array into.

    Returns for each window the index of each of its places, whether the place lies within the
    sequence, and whether this window scores it.  Every item is scored by one window; all but
    those at a sequence's start have at least ``CONTEXT - STEP`` items before them.
    """
    sizes = np.diff(starts)
    count = np.where(sizes > 0, np.maximum(0, -(-(sizes - CONTEXT) // STEP)) + 1, 0)
    row = np.repeat(np.arange(len(sizes)), count)
    number = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    within = (number * STEP)[:, None] + np.arange(CONTEXT)
    real = within < sizes[row][:, None]
    scored = real & ((number == 0)[:, None] | (np.arange(CONTEXT) >= CONTEXT - STEP))
    return np.where(real, starts[:-1][row][:, None] + within, 0), real, scored
