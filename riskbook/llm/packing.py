"""Training examples packed into sequences under several limits at once.

Every sequence has limits on its tokens, its segments (examples or parts of
them) and its loss-bearing tokens. The next example for a sequence is the one
whose demands, as shares of the limits, have the largest dot product with what
the sequence has left, among those that fit; so an example that needs much of
what is plentiful comes first. Each task packs its own rows as they come and
chooses among a bounded pool of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from riskbook.llm.batches import rows_of, to_batches
from riskbook.llm.token_counts import read_ranks

#: The pool of a task is refilled while it holds fewer examples and tokens than this.
POOL_EXAMPLES = 512
POOL_TOKENS = 8 << 20
#: A task numbers its sequences from its own number times this.
SEQUENCES_PER_TASK = 1 << 36

#: The split pattern of byte-level vocabularies, written so that it never goes back over long runs.
SPLIT = r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
END_OF_TEXT = "<|endoftext|>"


class Limits(NamedTuple):
    """The most that one sequence may hold."""
    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


class Piece(NamedTuple):
    """A run of an example's tokens that lies in one sequence."""
    example: Example
    start: int
    length: int


class Example:
    """An example of which the tokens from ``start`` on still wait for a place."""

    def __init__(self, key, ids: bytes, loss: bytes | None):
        self.key, self.ids, self.start, self.tokens = key, ids, 0, len(ids) // 4
        self.loss = None if loss is None else np.frombuffer(loss, dtype=np.uint8) != 0
        if self.loss is not None and len(self.loss) != self.tokens:
            raise ValueError(f"example {key!r} has {self.tokens} tokens and {len(self.loss)} loss marks")

    def loss_tokens(self, start: int, length: int) -> int:
        return length if self.loss is None else int(np.count_nonzero(self.loss[start:start + length]))

    def demand(self) -> tuple[int, int, int]:
        left = self.tokens - self.start
        return left, 1, self.loss_tokens(self.start, left)

    def fitting(self, tokens: int, loss_tokens: int) -> int:
        """How many of the next tokens fit into this room."""
        if self.loss is None:
            return min(self.tokens - self.start, tokens, loss_tokens)
        bearing = np.flatnonzero(self.loss[self.start:self.start + tokens])
        return int(bearing[loss_tokens]) if len(bearing) > loss_tokens else min(self.tokens - self.start, tokens)


class Pool:
    """Waiting examples and their demands; free places demand nothing."""

    def __init__(self, examples: Iterator[Example]):
        self.coming = examples
        self.held: list[Example | None] = [None] * POOL_EXAMPLES
        self.free = list(range(POOL_EXAMPLES))
        self.demands = np.zeros((POOL_EXAMPLES, 3), dtype=np.int64)
        self.tokens = 0

    def refill(self) -> bool:
        """Take in coming examples while there is room; false if none is left at all."""
        while self.free and self.tokens < POOL_TOKENS and (example := next(self.coming, None)):
            if example.tokens:
                place = self.free.pop()
                self.held[place], self.demands[place] = example, example.demand()
                self.tokens += example.tokens
        return len(self.free) < POOL_EXAMPLES

    def take(self, place: int, length: int) -> Piece:
        example = self.held[place]
        piece = Piece(example, example.start, length)
        example.start += length
        self.tokens -= length
        if example.start == example.tokens:
            self.held[place], self.demands[place] = None, 0
            self.free.append(place)
        else:
            self.demands[place] = example.demand()
        return piece


def fill(pool: Pool, limits: Limits, cut: bool) -> list[Piece]:
    """The pieces of the next sequence. Without ``cut``, only an example too large for any sequence is cut."""
    most = np.array(limits)
    room, pieces = most.copy(), []
    while room[0] and room[1]:
        demands = pool.demands
        fits = (demands[:, 0] > 0) & (demands <= room).all(axis=1)
        if fits.any():
            place = int(np.where(fits, (demands / most) @ (room / most), -1.0).argmax())
            length = int(demands[place, 0])
        else:
            waiting = demands[:, 0] > 0 if cut else (demands > most).any(axis=1)
            # The longest example is cut, but one that would start with a token for which there is no room.
            for place in np.argsort(np.where(waiting, -demands[:, 0], 0), kind="stable")[:np.count_nonzero(waiting)]:
                if length := pool.held[place].fitting(int(room[0]), int(room[2])):
                    break
            else:
                break
        piece = pool.take(int(place), length)
        room -= (length, 1, piece.example.loss_tokens(piece.start, length))
        pieces.append(piece)
    return pieces


def powers_of_two(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """Split a sequence into ones whose lengths are distinct powers of two, longest first."""
    left = sum(piece.length for piece in pieces)
    waiting = pieces[::-1]
    while left:
        room = 1 << left.bit_length() - 1
        left -= room
        own = []
        while room:
            example, start, length = waiting.pop()
            if length > room:
                waiting.append(Piece(example, start + room, length - room))
                length = room
            own.append(Piece(example, start, length))
            room -= length
        yield own


def sequences(examples: Iterator[Example], limits: Limits, cut: bool) -> Iterator[list[Piece]]:
    """All examples, packed."""
    pool = Pool(examples)
    while pool.refill():
        pieces = fill(pool, limits, cut)
        if cut and sum(piece.length for piece in pieces) < limits.tokens:
            yield from powers_of_two(pieces)
        else:
            yield pieces


def pack_sequences(examples: DataFrame, limits: Limits = Limits(), cut: bool = True, id_col: str = "id",
                   tokens_col: str = "token_ids", loss_col: str | None = None) -> DataFrame:
    """Place the tokens of every example in sequences, each token once.

    ``tokens_col`` holds ids as little-endian unsigned 32-bit integers and
    ``loss_col`` a byte for each token, not 0 if the token bears loss (null, or no
    such column: all do). Returns a row per piece: (id, start, length, token_ids,
    loss_tokens, example_tokens, sequence_id, offset), where ``start`` counts the
    example's tokens before the piece and ``offset`` those of the sequence.

    With ``cut``, examples are cut wherever that fills a sequence. One that still
    can't be filled, such as a task's last, is split into lengths that are powers
    of two, so nothing needs padding. Without it, only examples over a limit are
    cut, and sequences are to be padded to ``limits.tokens``.

    Rows may have null or repeated ids; each is an example of its own. One without
    tokens has no piece. The packing follows the order of a partition's rows, so
    the examples should come from stored files, whose order doesn't change when
    a task runs again.
    """
    if min(limits) < 1:
        raise ValueError(f"every limit must be at least 1: {limits}")
    loss = F.lit(None).cast("binary") if loss_col is None else F.col(loss_col)
    rows = examples.select(F.col(id_col).alias("id"), F.coalesce(tokens_col, F.lit(b"")).alias("ids"), loss.alias("loss"))
    kind = rows.schema["id"].dataType
    schema = pa.schema([("id", to_arrow_type(kind)), ("start", pa.int64()), ("length", pa.int64()),
                        ("token_ids", pa.binary()), ("loss_tokens", pa.int64()), ("example_tokens", pa.int64()),
                        ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        number = TaskContext.get().partitionId() * SEQUENCES_PER_TASK
        for sequence in sequences((Example(*row) for row in rows_of(batches)), limits, cut):
            offset = 0
            for example, start, length in sequence:
                yield (example.key, start, length, example.ids[4 * start:4 * (start + length)],
                       example.loss_tokens(start, length), example.tokens, number, offset)
                offset += length
            number += 1

    return rows.mapInArrow(lambda batches: to_batches(pieces(batches), schema),
                           f"id {kind.simpleString()}, start long, length long, token_ids binary, loss_tokens long, "
                           "example_tokens long, sequence_id long, offset long")


_loaded: dict[str, tiktoken.Encoding] = {}


def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a file of byte-pair ranks, with the end of text as the id after them; read once a process."""
    if path not in _loaded:
        ranks = read_ranks(path)
        _loaded[path] = tiktoken.Encoding("packed", pat_str=SPLIT, mergeable_ranks=ranks,
                                          special_tokens={END_OF_TEXT: len(ranks)})
    return _loaded[path]


def tokenised(docs: DataFrame, vocabulary: str, last: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, token_ids) of every whole text, with the id ``last`` behind it; a null text is empty."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType
    schema = pa.schema([("id", to_arrow_type(kind)), ("token_ids", pa.binary())])
    end = last.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoding(vocabulary).encode_to_numpy
        return to_batches(((i, encode(text, allowed_special="all").astype("<u4", copy=False).tobytes() + end)
                           for i, text in rows_of(batches)), schema)

    return rows.mapInArrow(run, f"id {kind.simpleString()}, token_ids binary")
