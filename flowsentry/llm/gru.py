"""A small bidirectional gated recurrent classifier with attention pooling, in numpy.

Each word enters as the sum of a word embedding and the mean of the embeddings
of its character n-grams. Two recurrent passes read a window of words, an
attention layer pools their states, and a logistic unit gives the logit.
"""

from __future__ import annotations

import numpy as np

from flowsentry.llm.tokens import Words, mix

Params = dict[str, np.ndarray]

WORD_ROWS, GRAM_ROWS = 1 << 13, 1 << 15
GRAM_SIZES = (4, 6)


def new_network(width: int = 10, hidden: int = 8, seed: int = 7) -> Params:
    """Parameters before training; row 0 of both embedding tables stays unused."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape, by=0.3: rng.normal(0, by, shape).astype(np.float32)
    net = {"word": draw(WORD_ROWS, width, by=0.1), "gram": draw(GRAM_ROWS, width, by=0.1)}
    for side in ("f", "b"):
        net |= {f"W{side}": draw(width, 3 * hidden), f"U{side}": draw(hidden, 3 * hidden)}
        net[f"c{side}"] = np.zeros(3 * hidden, dtype=np.float32)
    return net | {
        "A": draw(2 * hidden, hidden), "v": draw(hidden), "u": draw(2 * hidden),
        "o": np.zeros(1, dtype=np.float32),
    }


def word_features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words as embedding rows: ``ids`` of each word's distinct entry, word rows,
    n-gram rows, and where the n-grams of each distinct word begin."""
    _, pick, ids = np.unique(words.hashes, return_index=True, return_inverse=True)
    start, size = words.start[pick], (words.end - words.start)[pick]
    rows = (words.hashes[pick] % np.uint64(WORD_ROWS)).astype(np.int64)
    # Each word is spelled with one boundary sign in front and one behind.
    full = size + 2
    offset = np.cumsum(full) - full
    spelled = np.full(int(full.sum()) + max(GRAM_SIZES), 1, dtype=np.uint64)
    at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    spelled[at + np.repeat(offset + 1, size)] = words.codes[at + np.repeat(start, size)]
    parts = []
    for n in GRAM_SIZES:
        h = np.zeros(int(full.sum()), dtype=np.uint64)
        for k in range(n):
            h = h * np.uint64(1_000_003) + spelled[k : k + len(h)]
        count = np.maximum(full - n + 1, 1)  # a shorter word gives one n-gram that runs on into padding
        at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        short = np.repeat(full < n, count)
        gram = mix(h[at + np.repeat(offset, count)] + np.uint64(n)) % np.uint64(GRAM_ROWS)
        parts.append((count, np.where(short, 0, gram).astype(np.int64)))
    total = sum(c for c, _ in parts)
    begin = np.cumsum(total) - total
    grams = np.zeros(int(total.sum()), dtype=np.int64)
    shift = begin
    for count, gram in parts:
        at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        grams[at + np.repeat(shift, count)] = gram
        shift = shift + count
    return ids, rows, grams, begin


def embed(net: Params, rows: np.ndarray, grams: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Input vectors of distinct words."""
    if not len(rows):
        return np.zeros((0, net["word"].shape[1]), dtype=np.float32)
    count = np.diff(np.append(begin, len(grams)))[:, None]
    return net["word"][rows] + np.add.reduceat(net["gram"][grams], begin, axis=0) / count


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """Logistic function, in place."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


def recur(table: np.ndarray, index: np.ndarray, live: np.ndarray, U: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States (steps, hidden, batch) over rows ``index`` (steps, batch) of the projected inputs."""
    n = len(U)
    back = np.ascontiguousarray(U.T)
    h = np.zeros((n, index.shape[1]), dtype=np.float32)
    out = np.empty((len(index), *h.shape), dtype=np.float32)
    for t, at in enumerate(index):
        x, a = np.ascontiguousarray(table.take(at, axis=0).T), back @ h
        gates = _sigmoid(x[: 2 * n] + a[: 2 * n])
        z, r = gates[:n], gates[n:]
        new = np.tanh(x[2 * n :] + r * a[2 * n :])
        if keep is not None:
            keep.append((h, z, r, new, a[2 * n :]))
        h = h + live[t] * z * (new - h)
        out[t] = h
    return out


def _sum_by(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum the rows of ``values`` that share an index."""
    order = np.argsort(index, kind="stable")
    begin = np.flatnonzero(np.diff(index[order], prepend=-1))
    out = np.zeros((size, values.shape[1]), dtype=np.float32)
    out[index[order[begin]]] = np.add.reduceat(values[order], begin, axis=0)
    return out


def _recur_back(grad: np.ndarray, live: np.ndarray, U: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the inputs (steps, 3 * hidden, batch) and of U, from those of the states."""
    steps, n, batch = grad.shape
    d_in, d_u, dh = np.empty((steps, 3 * n, batch), dtype=np.float32), np.zeros_like(U), 0
    for t in reversed(range(steps)):
        h, z, r, new, a = kept[t]
        dh = dh + grad[t]
        m = live[t]
        d_new = dh * m * z * (1 - new * new)
        d_z = dh * m * (new - h) * z * (1 - z)
        d_r = d_new * a * r * (1 - r)
        d_in[t] = np.concatenate([d_z, d_r, d_new])
        d_a = np.concatenate([d_z, d_r, d_new * r])
        d_u += h @ d_a.T
        dh = dh * (1 - m * z) + U @ d_a
    return d_in, d_u


def project(net: Params, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inputs of both directions' gates for each distinct word."""
    return vectors @ net["Wf"] + net["cf"], vectors @ net["Wb"] + net["cb"]


def _forward(net: Params, tables: tuple[np.ndarray, np.ndarray], index: np.ndarray, live: np.ndarray, kept: tuple[list | None, list | None]):
    """States of both directions, attention's hidden layer and weights, pooled states, logits."""
    forward = recur(tables[0], index, live, net["Uf"], kept[0])
    backward = recur(tables[1], index[::-1], live[::-1], net["Ub"], kept[1])[::-1]
    states = np.concatenate([forward, backward], axis=1)
    hidden = np.tanh(net["A"].T @ states)
    score = net["v"] @ hidden - 1e4 * (1 - live)
    weight = np.exp(score - score.max(axis=0))
    weight /= weight.sum(axis=0)
    pooled = (weight[:, None] * states).sum(axis=0)
    return states, hidden, weight, pooled, net["u"] @ pooled + net["o"]


def window_logits(net: Params, tables: tuple[np.ndarray, np.ndarray], index: np.ndarray, live: np.ndarray) -> np.ndarray:
    """One logit per window; ``index`` (steps, batch) points into the projected words where ``live`` is 1."""
    return _forward(net, tables, index, live, (None, None))[-1]


def gradients(
    net: Params, features: tuple[np.ndarray, np.ndarray, np.ndarray], index: np.ndarray, live: np.ndarray, label: np.ndarray
) -> tuple[float, Params]:
    """Mean logistic loss of windows and its gradients."""
    rows, grams, begin = features
    vectors = embed(net, rows, grams, begin)
    kept = [], []
    states, hidden, weight, pooled, logit = _forward(net, project(net, vectors), index, live, kept)
    loss = float(np.mean(np.logaddexp(0, logit) - label * logit))
    d_logit = ((_sigmoid(logit.copy()) - label) / len(label)).astype(np.float32)
    out = {"o": d_logit.sum(keepdims=True), "u": pooled @ d_logit}
    d_pooled = net["u"][:, None] * d_logit
    d_weight = (states * d_pooled).sum(axis=1)
    d_score = weight * (d_weight - (weight * d_weight).sum(axis=0))
    d_hidden = net["v"][:, None] * d_score[:, None] * (1 - hidden * hidden)
    out["v"] = (hidden * d_score[:, None]).sum(axis=(0, 2))
    out["A"] = (states @ d_hidden.transpose(0, 2, 1)).sum(axis=0)
    d_states = weight[:, None] * d_pooled + net["A"] @ d_hidden
    n = states.shape[1] // 2
    d_vectors = np.zeros_like(vectors)
    for side, grad, k, order in (("f", d_states[:, :n], 0, 1), ("b", d_states[::-1, n:], 1, -1)):
        d_in, out[f"U{side}"] = _recur_back(grad, live[::order], net[f"U{side}"], kept[k])
        d_in = d_in.transpose(0, 2, 1).reshape(-1, 3 * n)
        flat = _sum_by(index[::order].ravel(), d_in, len(vectors))
        out[f"c{side}"], out[f"W{side}"] = d_in.sum(axis=0), vectors.T @ flat
        d_vectors += flat @ net[f"W{side}"].T
    count = np.diff(np.append(begin, len(grams)))
    out["word"] = _sum_by(rows, d_vectors, WORD_ROWS)
    out["gram"] = _sum_by(grams, np.repeat(d_vectors / count[:, None], count, axis=0), GRAM_ROWS)
    return loss, out


def adam(net: Params, grads: Params, state: dict, rate: float) -> None:
    """One step of Adam, in place."""
    state["t"] = t = state.get("t", 0) + 1
    for k, g in grads.items():
        m, s = state.setdefault(k, (np.zeros_like(g), np.zeros_like(g)))
        m += 0.1 * (g - m)
        s += 0.01 * (g * g - s)
        net[k] -= rate * (m / (1 - 0.9**t)) / (np.sqrt(s / (1 - 0.99**t)) + 1e-7)
