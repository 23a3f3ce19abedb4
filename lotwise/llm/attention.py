"""A small causal self-attention model over subword ids, in numpy.

Ids are numbered from frequent to rare. Each id has an embedding of its own, and the context
predicts the id itself, in up to three steps: one of the frequent ids or a section of rarer ones,
then a group in that section, then the id in that group. All steps depend on the context, and
together they are an exact distribution over the vocabulary at the cost of under 200 outcomes.

Texts longer than the context are read in overlapping windows of `2 * STRIDE` tokens. A window
scores its second half only, so each token is scored once and sees at least `STRIDE` others.
"""

from __future__ import annotations

import numpy as np

# Tokens below OWN are outcomes of their own in the first step, the others are in groups of GROUP,
# and so many of these groups make a section.
OWN, GROUP = 64, 40
SECTION = GROUP * GROUP
WIDTH, STRIDE = 16, 32
BATCH_WINDOWS = 128
# Token 0 stands for the end of a text, and before its start.
END = 0
# Key positions by query position: how far back they lie, and which are hidden as they come later.
_BACK = np.arange(STRIDE, 2 * STRIDE)[:, None] - np.arange(2 * STRIDE)[None, :]
_HIDDEN = _BACK < 0

Weights = dict[str, np.ndarray]


def token_numbers(frequency: np.ndarray) -> np.ndarray:
    """Each subword id's token: 1 for the most frequent id, and so on."""
    tokens = np.empty(len(frequency), np.int32)
    tokens[np.argsort(-frequency, kind="stable")] = np.arange(1, len(frequency) + 1)
    return tokens


def new_weights(counts: np.ndarray, seed: int = 0) -> Weights:
    """Weights that predict about the shares of `counts` (by token), whatever the context."""
    draw = np.random.default_rng(seed)
    sections = max(0, -(-(len(counts) - OWN) // SECTION))
    # Places without a token get next to no probability.
    logs = np.full(OWN + sections * SECTION, -30.0)
    logs[: len(counts)] = np.log((counts + 1.0) / (counts + 1.0).sum())
    rare = logs[OWN:].reshape(sections * GROUP, GROUP)
    mass = np.log(np.exp(rare).sum(axis=1))
    wide = np.log(np.exp(mass).reshape(sections, GROUP).sum(axis=1))
    step = lambda biases: np.concatenate([normal(len(biases), WIDTH, GROUP, scale=0.03), biases[:, None, :]], axis=1)
    normal = lambda *shape, scale=0.3: draw.normal(0, scale, shape)
    weights = {
        "embed": normal(len(counts), WIDTH), "query": normal(WIDTH, WIDTH), "key": normal(WIDTH, WIDTH), "value": normal(WIDTH, WIDTH),
        "distance": np.zeros(2 * STRIDE),
        # The last row of both is the bias.
        "out": np.vstack([normal(WIDTH, OWN + sections, scale=0.03), np.concatenate([logs[:OWN], wide])]),
        "groups": step(mass.reshape(sections, GROUP) - wide[:, None]), "members": step(rare - mass[:, None]),
    }
    return {k: w.astype(np.float32) for k, w in weights.items()}


def flat(weights: Weights) -> np.ndarray:
    return np.concatenate([w.ravel() for w in weights.values()])


def unflat(values: np.ndarray, like: Weights) -> Weights:
    cuts = np.cumsum([w.size for w in like.values()])[:-1]
    return {k: part.reshape(w.shape).astype(np.float32) for (k, w), part in zip(like.items(), np.split(values, cuts))}


def windows_of(tokens: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows over texts that end at the following start: rows of tokens and each row's text.

    Row r has the STRIDE tokens before its own and its own STRIDE; missing ones are -1. The
    targets of a row are its own tokens; the query for a token is the position before it.
    """
    sizes = np.diff(starts)
    rows = -(-sizes // STRIDE)
    text = np.repeat(np.arange(len(sizes)), rows)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(rows) - rows, rows)
    place = (nth * STRIDE)[:, None] + np.arange(-STRIDE - 1, STRIDE)[None, :]
    inside = (place >= 0) & (place < sizes[text][:, None])
    at = np.minimum(starts[text][:, None] + np.maximum(place, 0), len(tokens) - 1)
    return np.where(inside, tokens[at], np.where(place < 0, END, -1)).astype(np.int32), text


def _flat_product(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """x @ weight for windows of vectors, as one matrix product."""
    return (x.reshape(-1, WIDTH) @ weight).reshape(x.shape)


def _attend(w: Weights, rows: np.ndarray):
    seen = np.maximum(rows[:, :-1], 0)
    x = w["embed"].take(seen, axis=0)
    own = np.ascontiguousarray(x[:, STRIDE:])
    q, k, v = _flat_product(own, w["query"]), _flat_product(x, w["key"]), _flat_product(x, w["value"])
    a = q @ k.transpose(0, 2, 1)
    a += np.where(_HIDDEN, np.float32(-1e9), w["distance"][np.maximum(_BACK, 0)])
    # Scores are small, so they need no shift before the exponential.
    np.exp(np.minimum(a, np.float32(60), out=a), out=a)
    a /= a.sum(axis=2, keepdims=True)
    return seen, x, q, k, v, a, a @ v + own


def _targets(rows: np.ndarray, h: np.ndarray):
    """Where a row has own tokens, those tokens, and what was seen before each, with a one for the bias."""
    target = rows[:, STRIDE + 1 :]
    real = target >= 0
    own = h[real]
    return real, target[real], np.hstack([own, np.ones((len(own), 1), np.float32)])


def _first_step(target: np.ndarray) -> np.ndarray:
    return np.where(target < OWN, target, OWN + (target - OWN) // SECTION)


def _later_steps(target: np.ndarray) -> tuple[np.ndarray, list[tuple[str, int, slice, np.ndarray]]]:
    """The second and third steps that rare tokens of `target` take.

    Returns the places of rare tokens, sorted by token. For each section and group that they are in
    follow its weights' name and number, the range of its tokens among them and their outcomes.
    """
    rare = np.flatnonzero(target >= OWN)
    member = target[rare] - OWN
    order = np.argsort(member, kind="stable")
    rare, member = rare[order], member[order]
    steps = []
    for name, size, outcome in (("groups", SECTION, member // GROUP % GROUP), ("members", GROUP, member % GROUP)):
        number = member // size
        starts = np.flatnonzero(np.diff(number, prepend=-1)).tolist()
        steps += [(name, int(number[s]), slice(s, e), outcome[s:e]) for s, e in zip(starts, [*starts[1:], len(rare)])]
    return rare, steps


def _exp(z: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Turns logits into unscaled probabilities in place; their sums and the targets' log probabilities."""
    np.clip(z, -60, 60, out=z)
    hit = z[np.arange(len(z)), target]
    np.exp(z, out=z)
    total = z @ np.ones(z.shape[1], np.float32)
    return total, hit - np.log(total)


def token_scores(w: Weights, rows: np.ndarray) -> np.ndarray:
    """log10 probabilities of each row's own tokens (0 where there is none)."""
    scores = np.zeros((len(rows), STRIDE), np.float32)
    for start in range(0, len(rows), BATCH_WINDOWS):
        part = rows[start : start + BATCH_WINDOWS]
        real, target, h = _targets(part, _attend(w, part)[-1])
        _, logs = _exp(h @ w["out"], _first_step(target))
        rare, steps = _later_steps(target)
        rare_h, more = h[rare], np.zeros(len(rare), np.float32)
        for name, number, at, outcome in steps:
            more[at] += _exp(rare_h[at] @ w[name][number], outcome)[1]
        logs[rare] += more
        scores[start : start + BATCH_WINDOWS][real] = logs / np.float32(np.log(10))
    return scores


def _errors(z: np.ndarray, target: np.ndarray, n: int) -> np.ndarray:
    """The gradient of the mean loss of `n` tokens by the logits, in their place."""
    total, _ = _exp(z, target)
    z *= (1 / (total * n))[:, None]
    z[np.arange(len(z)), target] -= np.float32(1 / n)
    return z


def _gradients(w: Weights, rows: np.ndarray) -> dict[str, tuple[slice | np.ndarray, np.ndarray]]:
    """For each weight the part that these rows touch and its gradient."""
    seen, x, q, k, v, a, h = _attend(w, rows)
    real, target, own = _targets(rows, h)
    p = _errors(own @ w["out"], _first_step(target), len(target))
    out, down = own.T @ p, p @ w["out"][:-1].T
    later = {"groups": ([], []), "members": ([], [])}
    rare, steps = _later_steps(target)
    rare_own, rare_down = own[rare], np.zeros((len(rare), WIDTH), np.float32)
    for name, number, at, outcome in steps:
        p = _errors(rare_own[at] @ w[name][number], outcome, len(target))
        later[name][0].append(number)
        later[name][1].append(rare_own[at].T @ p)
        rare_down[at] += p @ w[name][number][:-1].T
    down[rare] += rare_down
    dh = np.zeros_like(h)
    dh[real] = down

    ds = dh @ v.transpose(0, 2, 1)
    # What a query attends to sums up in its output, so the mean of `ds` by attention needs no pass over it.
    ds -= (dh * (h - x[:, STRIDE:])).sum(axis=2, keepdims=True)
    ds *= a
    dq, dk, dv = ds @ k, ds.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ dh
    dx = _flat_product(dk, w["key"].T) + _flat_product(dv, w["value"].T)
    dx[:, STRIDE:] += _flat_product(dq, w["query"].T) + dh
    order = np.argsort(seen, axis=None, kind="stable")
    tokens = seen.ravel()[order]
    starts = np.flatnonzero(np.diff(tokens, prepend=-1))
    embed = np.add.reduceat(dx.reshape(-1, WIDTH)[order], starts, axis=0)
    distance = np.bincount(np.maximum(_BACK, 0).ravel(), ds.sum(axis=0).ravel(), 2 * STRIDE)
    product = lambda left, right: left.reshape(-1, WIDTH).T @ right.reshape(-1, WIDTH)
    every = slice(None)
    return {
        "embed": (tokens[starts], embed), "query": (every, product(x[:, STRIDE:], dq)), "key": (every, product(x, dk)),
        "value": (every, product(x, dv)), "distance": (every, distance), "out": (every, out),
        **{name: (np.array(numbers), np.array(parts)) for name, (numbers, parts) in later.items() if numbers},
    }


class Trainer:
    """Adam over batches of windows, from given weights. What a batch doesn't touch stays as it is."""

    def __init__(self, weights: Weights, rate: float = 0.01):
        self.weights = {k: v.copy() for k, v in weights.items()}
        self.rate, self.steps = rate, 0
        self.mean, self.square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))

    def learn(self, rows: np.ndarray) -> None:
        self.steps += 1
        for k, (at, g) in _gradients(self.weights, rows).items():
            mean, square = 0.9 * self.mean[k][at] + 0.1 * g, 0.99 * self.square[k][at] + 0.01 * g * g
            self.mean[k][at], self.square[k][at] = mean, square
            step = mean / (1 - 0.9**self.steps) / (np.sqrt(square / (1 - 0.99**self.steps)) + 1e-8)
            self.weights[k][at] -= (self.rate * step).astype(np.float32)
