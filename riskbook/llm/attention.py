"""A small causal self-attention language model over subword ids, in numpy.

Subwords are numbered by falling frequency and predicted in two steps, the
block of ``SIDE`` neighbours first and the place in it next, so a prediction
costs two small softmaxes instead of one over the whole vocabulary. Those that
open a word have blocks of their own, which gives the chance that a word ends
at any place: the sum over these blocks. Texts are
read in windows that overlap: each window repeats the last subwords before it
as context, and every subword is scored in one window only.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

#: SIDE blocks of SIDE subwords each; one block's worth stays free, so that openings and others share none.
SIDE = 64
SUBWORDS = SIDE * SIDE
KNOWN = SUBWORDS - SIDE
WINDOW = 16
#: Subwords at a window's start that only serve as context, except in the first window.
CONTEXT = 3
WIDTH = 32
#: Width of the queries and keys.
LOOK = 16
#: Windows that are computed at once.
BATCH = 48
#: Training: windows drawn at most, times that each is read, windows in a step and the first step size.
TRAIN_WINDOWS = 200_000
EPOCHS = 3
TRAIN_BATCH = 256
RATE = 0.04
#: Logits are cut to this size, which keeps the exponentials and their inverse sums finite.
HIGHEST = 60.0
ONES = np.ones(SIDE, dtype=np.float32)
MASK = np.tril(np.ones((WINDOW, WINDOW), dtype=np.float32))


def windows(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (window, place) that cover a sequence, and whether each is scored there."""
    starts = np.arange(0, max(length - CONTEXT, 1), WINDOW - CONTEXT)
    places = starts[:, None] + np.arange(WINDOW)
    scored = places < length
    scored[1:, :CONTEXT] = False
    return np.minimum(places, length - 1), scored


@dataclass
class Attention:
    """Weights of the model; ``order`` gives each subword's number, ``opening`` the blocks of those that open a word."""

    order: np.ndarray
    opening: int
    weights: dict[str, np.ndarray]
    tables: tuple[np.ndarray, np.ndarray] | None = None

    @classmethod
    def start(cls, counts: np.ndarray, opens: np.ndarray, seed: int = 0) -> Attention:
        """Untrained weights that predict every subword by its frequency alone; ``opens`` tells which open a word."""
        rng = np.random.default_rng(seed)
        opening = -(-np.count_nonzero(opens) // SIDE)
        order = np.empty(SUBWORDS, dtype=np.int64)
        by_count = np.argsort(-counts[:KNOWN], kind="stable")
        first, rest = by_count[opens[by_count]], by_count[~opens[by_count]]
        order[first], order[rest] = np.arange(len(first)), opening * SIDE + np.arange(len(rest))
        order[KNOWN:] = np.setdiff1d(np.arange(SUBWORDS), order[:KNOWN])
        share = np.empty(SUBWORDS)
        share[order] = (counts + 0.1) / (counts + 0.1).sum()
        blocks = share.reshape(SIDE, SIDE)

        def small(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

        return cls(order, opening, {
            "subword": rng.normal(0, 0.3, (SUBWORDS, WIDTH)).astype(np.float32),
            "place": rng.normal(0, 0.1, (WINDOW, WIDTH)).astype(np.float32),
            "query": small(WIDTH, LOOK), "key": small(WIDTH, LOOK), "value": small(WIDTH, WIDTH),
            "block": small(WIDTH, SIDE) * 0.1,
            "block_offset": np.log(blocks.sum(axis=1)).astype(np.float32),
            "gate": np.ones((SIDE, WIDTH), dtype=np.float32),
            "inner": small(WIDTH, SIDE) * 0.1,
            "inner_offset": np.log(blocks / blocks.sum(axis=1, keepdims=True)).astype(np.float32),
        })

    def log_probabilities(self, read: np.ndarray, following: np.ndarray, lengths: np.ndarray
                          ) -> tuple[np.ndarray, np.ndarray]:
        """Natural log probability of each ``following`` subword after those of ``read`` up to its place.

        Returns also the log probability that any subword which opens a word follows there.
        The sequences, of the given lengths, stand one after another and don't see each other.
        """
        if self.tables is None:
            self.tables = self._tables()
        placed = [windows(n) for n in lengths]
        starts = np.cumsum(lengths) - lengths
        places = np.concatenate([own + start for (own, _), start in zip(placed, starts)])
        scored = np.concatenate([own for _, own in placed])
        read, following = self.order[read], self.order[following]
        out, opens = np.empty(len(read), dtype=np.float32), np.empty(len(read), dtype=np.float32)
        blocks = (np.arange(SIDE) < self.opening).astype(np.float32)
        for i in range(0, len(places), BATCH):
            at, counted = places[i:i + BATCH], scored[i:i + BATCH]
            logs, state = self._forward(read[at], following[at], self.tables)
            out[at[counted]] = logs[counted]
            exponentials = state["blocks"]
            opens[at[counted]] = np.log(exponentials @ blocks / (exponentials @ ONES)).reshape(at.shape)[counted]
        return out, opens

    def _tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Input, query, key and value of every subword and of every place; a token's are their sums."""
        w = self.weights
        maps = np.concatenate([np.eye(WIDTH, dtype=np.float32), w["query"] * LOOK ** -0.5, w["key"], w["value"]],
                              axis=1).astype(np.float32)
        return w["subword"] @ maps, w["place"] @ maps

    def _forward(self, read: np.ndarray, following: np.ndarray, tables: tuple[np.ndarray, np.ndarray]
                 ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        w = self.weights
        token = np.take(tables[0], read, axis=0)
        token += tables[1]
        x, query, key, value = np.split(token, [WIDTH, WIDTH + LOOK, WIDTH + 2 * LOOK], axis=2)
        looks = np.matmul(query, np.ascontiguousarray(key.transpose(0, 2, 1)))
        _exponentials(looks)
        looks *= MASK
        looks /= (looks @ ONES[:WINDOW])[:, :, None]
        seen = np.matmul(looks, value)
        seen += x
        seen = seen.reshape(-1, WIDTH)
        block, inner = np.divmod(following.ravel(), SIDE)
        gate = np.take(w["gate"], block, axis=0)
        gated = seen * gate
        block_logits = seen @ w["block"]
        block_logits += w["block_offset"]
        inner_logits = gated @ w["inner"]
        inner_logits += np.take(w["inner_offset"], block, axis=0)
        logs = _softmax(block_logits, block) + _softmax(inner_logits, inner)
        state = {"x": x, "query": query, "key": key, "value": value, "looks": looks, "seen": seen, "gate": gate,
                 "gated": gated, "blocks": block_logits, "inners": inner_logits, "block": block, "inner": inner}
        return logs.reshape(following.shape), state

    def gradients(self, read: np.ndarray, following: np.ndarray, counted: np.ndarray,
                  tables: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss of the counted places and its gradient for every weight."""
        w = self.weights
        logs, s = self._forward(read, following, tables or self._tables())
        rows, share = np.arange(read.size), (counted / counted.sum()).astype(np.float32).reshape(-1, 1)
        d_blocks, d_inners = s["blocks"], s["inners"]
        d_blocks /= (d_blocks @ ONES)[:, None]
        d_inners /= (d_inners @ ONES)[:, None]
        d_blocks[rows, s["block"]] -= 1
        d_inners[rows, s["inner"]] -= 1
        d_blocks *= share
        d_inners *= share
        d_gated = d_inners @ w["inner"].T
        d_seen = (d_blocks @ w["block"].T + d_gated * s["gate"]).reshape(s["x"].shape)
        d_looks = np.matmul(d_seen, s["value"].transpose(0, 2, 1))
        d_looks = s["looks"] * (d_looks - (d_looks * s["looks"]).sum(axis=2, keepdims=True))
        d_value = np.matmul(s["looks"].transpose(0, 2, 1), d_seen)
        d_query = np.matmul(d_looks, s["key"]) * np.float32(LOOK ** -0.5)
        d_key = np.matmul(d_looks.transpose(0, 2, 1), s["query"])
        d_x = d_seen + d_query @ w["query"].T + d_key @ w["key"].T + d_value @ w["value"].T
        flat = s["x"].reshape(-1, WIDTH).T
        in_block = np.take(np.eye(SIDE, dtype=np.float32), s["block"], axis=0).T
        return -float((logs.reshape(-1, 1) * share).sum()), {
            "subword": _sums_by(read.ravel(), d_x.reshape(-1, WIDTH), SUBWORDS),
            "place": d_x.sum(axis=0),
            "query": flat @ d_query.reshape(-1, LOOK), "key": flat @ d_key.reshape(-1, LOOK),
            "value": flat @ d_value.reshape(-1, WIDTH),
            "block": s["seen"].T @ d_blocks, "block_offset": d_blocks.sum(axis=0),
            "gate": in_block @ (d_gated * s["seen"]),
            "inner": s["gated"].T @ d_inners, "inner_offset": in_block @ d_inners,
        }


def _exponentials(logits: np.ndarray) -> None:
    """Replace logits by their exponentials; the extremes are found faster than all are cut."""
    if logits.max() > HIGHEST or logits.min() < -HIGHEST:
        np.clip(logits, -HIGHEST, HIGHEST, out=logits)
    np.exp(logits, out=logits)


def _softmax(logits: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log probability of each row's chosen column; leaves the exponentials in ``logits``."""
    picked = np.clip(logits[np.arange(len(chosen)), chosen], -HIGHEST, HIGHEST)
    _exponentials(logits)
    return picked - np.log(logits @ ONES)


def _sums_by(keys: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.stack([np.bincount(keys, column, size) for column in values.T], axis=1).astype(np.float32)


class Adam:
    """Moves a model's weights against their gradients, by steps that running means of these scale."""

    def __init__(self, model: Attention):
        self.model, self.taken = model, 0
        self.first, self.second = dict.fromkeys(model.weights, 0), dict.fromkeys(model.weights, 0)

    def step(self, gradients: dict[str, np.ndarray], rate: float) -> None:
        self.taken += 1
        size = rate * np.sqrt(1 - 0.99 ** self.taken) / (1 - 0.9 ** self.taken)
        for name, g in gradients.items():
            m = self.first[name] = 0.9 * self.first[name] + 0.1 * g
            v = self.second[name] = 0.99 * self.second[name] + 0.01 * g * g
            self.model.weights[name] -= (size * m / (np.sqrt(v) + 1e-8)).astype(np.float32)


def examples(order: np.ndarray, text: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of the subwords read and of those that follow, and whether each is scored there."""
    places, scored = windows(len(text) + 1)
    return order[np.concatenate([[end], text])][places], order[np.concatenate([text, [end]])][places], scored


def train(texts: list[np.ndarray], end: int, opens: np.ndarray, seed: int = 0) -> Attention:
    """Fit the model by Adam on sequences of subwords, each followed by ``end``.

    ``opens`` tells of each known subword whether it opens a word; ``end`` counts as one that does.

    Of all windows at most ``TRAIN_WINDOWS`` are drawn, and read ``EPOCHS``
    times. Without texts every subword stays as likely as any other.
    """
    counts = np.bincount(np.concatenate([np.full(len(texts), end), *texts]).astype(np.int64), minlength=SUBWORDS)
    model, rng = Attention.start(counts, opens, seed), np.random.default_rng(seed)
    if not texts:
        return model
    read, following, counted = zip(*(examples(model.order, text, end) for text in texts))
    drawn = rng.permutation(sum(map(len, read)))[:TRAIN_WINDOWS]
    read, following, counted = (np.concatenate(x)[drawn] for x in (read, following, counted))
    batches = -(-len(read) // TRAIN_BATCH)
    adam = Adam(model)
    for step in range(EPOCHS * batches):
        own = slice(step % batches, None, batches)
        _, gradients = model.gradients(read[own], following[own], counted[own])
        adam.step(gradients, RATE * (1 - step / (EPOCHS * batches)))
    return model


def gradient_sums(model: Attention, texts: Iterable[np.ndarray], end: int) -> np.ndarray:
    """Number of subwords scored in all windows of the texts, and the sums of their gradients for all weights in turn."""
    sums, tables = np.zeros(1 + sum(w.size for w in model.weights.values())), model._tables()

    def add(held: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        read, following, counted = map(np.concatenate, zip(*held))
        for i in range(0, len(read), TRAIN_BATCH):
            own = slice(i, i + TRAIN_BATCH)
            n = counted[own].sum()
            _, gradients = model.gradients(read[own], following[own], counted[own], tables)
            sums[0] += n
            sums[1:] += n * np.concatenate([gradients[name].ravel() for name in model.weights])

    held, size = [], 0
    for text in texts:
        held.append(examples(model.order, text, end))
        size += len(held[-1][0])
        if size >= 8 * TRAIN_BATCH:
            add(held)
            held, size = [], 0
    if held:
        add(held)
    return sums


def mean_gradients(model: Attention, sums: np.ndarray) -> dict[str, np.ndarray]:
    """The gradient of each weight for the mean loss, from added ``gradient_sums``."""
    ends = np.cumsum([w.size for w in model.weights.values()])
    parts = np.split(sums[1:] / sums[0], ends[:-1])
    return {name: part.reshape(w.shape) for (name, w), part in zip(model.weights.items(), parts)}
