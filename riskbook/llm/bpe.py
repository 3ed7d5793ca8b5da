"""Byte-pair encoding with a public vocabulary file, and decoding back to text.

A word's symbols form a doubly linked list. A priority queue holds the merge
rank of each neighbouring pair; the best merge joins its two symbols and queues
the new neighbours, and entries whose pair has changed since are skipped when
they surface. That takes n log n steps for a word of n characters, so a text
without spaces does no harm. Normalisation and splitting follow the file.
"""

from __future__ import annotations

import json
import re
import sys
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from riskbook.llm.batches import rows_of, to_batches

#: Words, and pieces of words, whose encoding a task remembers before it starts anew.
REMEMBERED = 500_000
#: Longer words are encoded each time that they occur.
LONGEST_REMEMBERED = 64
STALE = -1
#: Bits of a queue entry that hold a position, enough for a word of 2 ** 28 characters.
POSITION_BITS = 28
LAST_POSITION = (1 << POSITION_BITS) - 1
ASCII_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
#: White space as the vocabulary file's normaliser sees it; str.split() also splits at these controls.
CONTROLS = re.compile(r"[\x1c-\x1f]")
WORDS = re.compile(r"[^\t-\r \x85\xa0  -     　]+")


class WordBpe:
    """Encoder and decoder for a vocabulary whose words end in a suffix and never span white space."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        ids = model["vocab"]
        self.suffix = model["end_of_word_suffix"]
        self.symbol_ids = {s: i for s, i in ids.items() if len(s.removesuffix(self.suffix) or s) == 1}
        self.width = len(ids)
        id_bits = self.width.bit_length()
        self.id_mask = (1 << id_bits) - 1
        self.merges = {ids[a] * self.width + ids[b]: rank << id_bits | ids[a + b]
                       for rank, (a, b) in enumerate(model["merges"])}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = special
        self.special_split = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.strings = {i: s for s, i in (ids | special).items()}
        library = Tokenizer.from_file(path)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.remembered: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def merge(self, piece: str) -> list[int]:
        """Token ids of one piece of text, given as the vocabulary's byte characters.

        A merge is one integer, its rank above the id that it makes, and a queue
        entry is the merge above the position of its left symbol.
        """
        known, merges, width = self.symbol_ids, self.merges, self.width
        symbols = [known[c] for c in piece[:-1]]
        symbols.append(known[piece[-1] + self.suffix])
        n = len(symbols)
        best = [merges.get(a * width + b, STALE) for a, b in pairwise(symbols)]
        queue = [m << POSITION_BITS | i for i, m in enumerate(best) if m != STALE]
        if not queue:
            return symbols
        best.append(STALE)
        heapify(queue)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        while queue:
            entry = heappop(queue)
            i = entry & LAST_POSITION
            if best[i] != entry >> POSITION_BITS:
                continue
            gone = after[i]
            symbols[i] = joined = best[i] & self.id_mask
            symbols[gone] = best[gone] = STALE
            after[i] = following = after[gone]
            if following < n:
                before[following] = i
                best[i] = m = merges.get(joined * width + symbols[following], STALE)
                if m != STALE:
                    heappush(queue, m << POSITION_BITS | i)
            else:
                best[i] = STALE
            left = before[i]
            if left >= 0:
                best[left] = m = merges.get(symbols[left] * width + joined, STALE)
                if m != STALE:
                    heappush(queue, m << POSITION_BITS | left)
        return [s for s in symbols if s != STALE]

    def _piece(self, piece: str) -> bytes:
        """Ids of a piece as little-endian unsigned 32-bit integers."""
        ids = array("I", self.merge(piece))
        if sys.byteorder == "big":
            ids.byteswap()
        packed = ids.tobytes()
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self.pieces) >= REMEMBERED:
                self.pieces.clear()
            self.pieces[piece] = packed
        return packed

    def _word(self, word: str) -> bytes:
        """Ids of a word between white space, as little-endian unsigned 32-bit integers."""
        if word.isascii() and word.isprintable():
            pieces = ASCII_PIECES.findall(word.lower())
        else:
            pieces = [p for p, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(word))]
        known, piece = self.pieces, self._piece
        ids = b"".join([known.get(p) or piece(p) for p in pieces])
        if len(word) <= LONGEST_REMEMBERED:
            if len(self.remembered) >= REMEMBERED:
                self.remembered.clear()
            self.remembered[word] = ids
        return ids

    def forget(self) -> None:
        """Free the memory of all remembered words."""
        self.remembered, self.pieces = {}, {}

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers; special strings get their own ids."""
        if self.special_split and self.special_split.search(text):
            return b"".join(self.special[part].to_bytes(4, "little") if part in self.special
                            else self._plain(part) for part in self.special_split.split(text))
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        words = WORDS.findall(text) if CONTROLS.search(text) else text.split()
        known, word = self.remembered, self._word
        return b"".join([known.get(w) or word(w) for w in words])

    def decode(self, ids: bytes) -> str:
        """The vocabulary strings of the ids, with spaces between, as the file names no decoder."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


_loaded: dict[str, WordBpe] = {}


def load(path: str) -> WordBpe:
    """The encoder for a vocabulary file; each Python process reads the file once."""
    if path not in _loaded:
        _loaded[path] = WordBpe(path)
    return _loaded[path]


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id",
                     text_col: str = "text", decoded: bool = True) -> DataFrame:
    """(id, n_tokens, token_ids[, decoded]) of every row, whatever its id; null text is empty.

    token_ids are packed as little-endian unsigned 32-bit integers. ``vocabulary``
    is the path of the file on every machine of the cluster.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    fields = [("n_tokens", pa.int64()), ("token_ids", pa.binary())] + [("decoded", pa.string())] * decoded
    kind = rows.schema["id"].dataType
    id_type = to_arrow_type(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(vocabulary)
        out = ((i, len(ids := bpe.encode(text)) // 4, ids) + ((bpe.decode(ids),) if decoded else ())
               for i, text in rows_of(batches))
        try:
            yield from to_batches(out, pa.schema([("id", id_type), *fields]))
        finally:
            # Spark keeps the worker for later tasks, which need its memory for other work.
            bpe.forget()

    schema = f"id {kind.simpleString()}, n_tokens long, token_ids binary" + ", decoded string" * decoded
    return rows.mapInArrow(run, schema)
