"""Token counts of documents that are being edited.

A document's pre-tokens are the leaves of a segment tree of character and token
counts. An edit re-encodes only the leaves that it can affect: from the last
boundary that the change is too far away to move, to the first old boundary
behind it that the new split meets again. The sums above them are then updated.
Leaves can be stored with the edited text, so the next edits find the tree as it was left.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from riskbook.llm.batches import to_batches

#: The split pattern of the vocabulary. It never looks back, and ahead by at most LOOKAHEAD characters.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LOOKAHEAD = 3
REMEMBERED = 400_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a file of byte-pair ranks, by their bytes."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class Counter(dict):
    """Number of tokens of each pre-token."""

    def __init__(self, path: str):
        super().__init__()
        ranks = read_ranks(path)
        self.split = regex.compile(PATTERN)
        self.encoding = tiktoken.Encoding("counted", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, piece: str) -> int:
        n = len(self.encoding.encode_ordinary(piece))
        if len(piece) < 64:
            self[piece] = n
        return n


class TokenTree:
    """A text with a segment tree of (characters, tokens) over its pre-tokens."""

    def __init__(self, text: str, counter: Counter, stored: bytes | None = None):
        """Build the tree from its ``stored`` leaves, which must belong to the text, or by encoding the text."""
        self.text, self.counter, self.encoded = text, counter, 0
        if stored is None:
            pieces = counter.split.findall(text)
            self._build(np.array([list(map(len, pieces)), list(map(counter.__getitem__, pieces))], dtype=np.int64).T)
        else:
            self._build(np.frombuffer(stored, dtype="<i4").reshape(-1, 2))

    def _build(self, own: np.ndarray) -> None:
        """Make a tree of the given leaves, each a pre-token's (characters, tokens)."""
        self.leaves = size = 1 << max(len(own) - 1, 0).bit_length()
        self.sums = np.zeros((2 * size, 2), dtype=np.int64)
        self.sums[size:size + len(own)] = own
        while size > 1:
            self.sums[size // 2:size] = self.sums[size:2 * size:2] + self.sums[size + 1:2 * size:2]
            size //= 2

    def stored(self) -> bytes:
        """The leaves as little-endian 32-bit pairs (characters, tokens)."""
        own = self.sums[self.leaves:]
        return own[own[:, 0] > 0].astype("<i4").tobytes()

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def _leaf(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character (the last for the end of the text), and where the leaf starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if place >= start + self.sums[node, 0] and self.sums[node + 1, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node, start

    def edit(self, start: int, end: int, replacement: str) -> None:
        """Replace the characters from ``start`` to ``end``; places outside the text move to its nearest end."""
        start = min(max(start, 0), len(self.text))
        end = min(max(end, start), len(self.text))
        first, at = self._leaf(max(start - LOOKAHEAD, 0))
        self.text = self.text[:start] + replacement + self.text[end:]
        moved = len(replacement) - (end - start)
        last, boundary, pieces, begun = first + 1, at + int(self.sums[first, 0]), [], at
        while at < len(self.text):
            piece = self.counter.split.match(self.text, at)[0]
            pieces.append((len(piece), self.counter[piece]))
            at += len(piece)
            while last < 2 * self.leaves and (boundary < end or boundary + moved < at):
                boundary += int(self.sums[last, 0])
                last += 1
            if boundary >= end and boundary + moved == at:
                break
        else:
            last = 2 * self.leaves
        self.encoded += at - begun
        self._set(first, last, pieces)

    def _set(self, first: int, last: int, pieces: list[tuple[int, int]]) -> None:
        """Put pre-tokens in the place of some leaves, and add up the nodes above them.

        If they need more leaves than there are, the tree is laid out anew from the leaves' sums.
        """
        if len(pieces) > last - first:
            before, after = self.sums[self.leaves:first], self.sums[last:]
            self._build(np.concatenate([before[before[:, 0] > 0], pieces, after[after[:, 0] > 0]]))
            return
        self.sums[first:last] = 0
        if pieces:
            self.sums[first:first + len(pieces)] = pieces
        first, last = first // 2, (last - 1) // 2
        while first:
            self.sums[first:last + 1] = self.sums[2 * first:2 * last + 2:2] + self.sums[2 * first + 1:2 * last + 2:2]
            first, last = first // 2, last // 2


def count_edited(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                 edits_col: str = "edits", tree_col: str | None = None, keep_trees: bool = False) -> DataFrame:
    """(id, n_tokens_before, n_tokens, n_chars, n_chars_encoded[, text, tree]) of every row.

    With ``keep_trees`` the edited text and its tree are returned too. Written
    and given back as the text and ``tree_col`` of the next edits, they save
    encoding the text again; a row without a tree gets a new one.

    ``edits`` lists changes (start, end, replacement), each in characters of the
    text as the one before left it. Null texts are empty, null lists hold no
    changes, and in a change a null start is 0, a null end the start and a null
    replacement empty. ``vocabulary`` is a file of byte-pair ranks on every machine.
    """
    change = "array<struct<start: long, end: long, replacement: string>>"
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
                       F.col(edits_col).cast(change).alias("edits"),
                       (F.lit(None) if tree_col is None else F.col(tree_col)).cast("binary").alias("tree"))
    kind = rows.schema["id"].dataType
    names = ["n_tokens_before", "n_tokens", "n_chars", "n_chars_encoded"]
    kept = [("text", pa.string()), ("tree", pa.binary())] * keep_trees
    schema = pa.schema([("id", to_arrow_type(kind)), *((n, pa.int64()) for n in names), *kept])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(vocabulary)

        def counted():
            for batch in batches:
                for i, text, edits, stored in zip(*batch.columns):
                    if len(counter) > REMEMBERED:
                        counter.clear()
                    tree = TokenTree(text.as_py(), counter, stored.as_py())
                    before = tree.tokens
                    for e in edits.as_py() or []:
                        if e:
                            start = e["start"] or 0
                            tree.edit(start, start if e["end"] is None else e["end"], e["replacement"] or "")
                    figures = i.as_py(), before, tree.tokens, len(tree.text), tree.encoded
                    yield (*figures, tree.text, tree.stored()) if keep_trees else figures

        return to_batches(counted(), schema)

    columns = [f"id {kind.simpleString()}", *(f"{n} long" for n in names), *["text string", "tree binary"] * keep_trees]
    return rows.mapInArrow(run, ", ".join(columns))
