"""Fill-in-the-middle training texts: a document cut in three, with its middle moved to the end.

Cuts fall between units: runs of letters, and single other characters. The
offsets at which units end form a compressed set: they are kept in containers of
2 ** 16 offsets, each as a sorted array, a bitmap or runs, whichever is smallest,
and each container knows how many offsets come before it. The offset of the k-th
boundary is then found by a search among the containers and a select in one.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from riskbook.llm.batches import rows_of, to_batches

CONTAINER_BITS = 16
BITMAP_BYTES = (1 << CONTAINER_BITS) // 8
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


class Marks(NamedTuple):
    """The strings before the prefix, the suffix and the middle of a rearranged text."""
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def check(self) -> None:
        """A mark must not begin inside a mark, or a text's end and the next mark could look like one."""
        if len(set(self)) < 3 or not all(self) or any(mark[0] in other[1:] for mark in self for other in self):
            raise ValueError(f"marks {tuple(self)} can't be told apart in a text")


class ArrayContainer:
    """Few offsets, as they are."""

    def __init__(self, low: np.ndarray):
        self.low = low.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.low[k])


class BitmapContainer:
    """Many offsets: one bit each, with running counts by byte."""

    def __init__(self, low: np.ndarray):
        bits = np.zeros(1 << CONTAINER_BITS, dtype=bool)
        bits[low] = True
        self.bytes = np.packbits(bits, bitorder="little")
        self.up_to = np.cumsum(np.bitwise_count(self.bytes), dtype=np.int64)

    def select(self, k: int) -> int:
        at = int(np.searchsorted(self.up_to, k, side="right"))
        inside = k - (int(self.up_to[at - 1]) if at else 0)
        return at * 8 + int(np.flatnonzero(np.unpackbits(self.bytes[at:at + 1], bitorder="little"))[inside])


class RunContainer:
    """Unbroken runs of offsets: where each starts, and how many offsets come before it."""

    def __init__(self, low: np.ndarray, first: np.ndarray):
        self.starts, self.before = low[first].astype(np.uint16), first

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, side="right")) - 1
        return int(self.starts[run]) + k - int(self.before[run])


def container(low: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container for sorted, distinct offsets below 2 ** 16."""
    first = np.flatnonzero(np.diff(low, prepend=-2) != 1)
    as_array, as_runs = 2 * len(low), 4 * len(first)
    if as_runs < min(as_array, BITMAP_BYTES):
        return RunContainer(low, first)
    return ArrayContainer(low) if as_array <= BITMAP_BYTES else BitmapContainer(low)


class BoundarySet:
    """Sorted offsets in containers, with select by rank."""

    def __init__(self, offsets: np.ndarray):
        high = offsets >> CONTAINER_BITS
        first = np.flatnonzero(np.diff(high, prepend=-1))
        self.before = first.tolist()
        self.bases = (high[first] << CONTAINER_BITS).tolist()
        self.containers = [container(part - base) for part, base in zip(np.split(offsets, first[1:]), self.bases)]
        self.size = len(offsets)

    def select(self, k: int) -> int:
        """The k-th smallest offset, from 0."""
        at = bisect_right(self.before, k) - 1
        return self.bases[at] + self.containers[at].select(k - self.before[at])


def boundaries(text: str) -> BoundarySet:
    """Offsets in code points at which units start or end; there is one more of them than units."""
    codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
    letter = ((codes | 32) - np.uint32(97)) < 26
    ends = np.flatnonzero(~(letter[:-1] & letter[1:])) + 1
    return BoundarySet(np.concatenate([[0], ends, [len(codes)]] if len(codes) else [[0]]).astype(np.int64))


def rearrange(text: str, digest: str, marks: Marks, rearranged: int, suffix_first: int) -> tuple:
    """(units, form, prefix length, middle length, output) of one text; the digest's numbers decide."""
    found = boundaries(text)
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or h3 % 100 >= rearranged or any(mark in text for mark in marks):
        return found.size - 1, PLAIN, None, None, text
    start, end = (found.select(k) for k in sorted((h1 % found.size, h2 % found.size)))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if h4 % 100 < suffix_first:
        form, output = SUFFIX_FIRST, f"{marks.suffix}{suffix}{marks.prefix}{prefix}{marks.middle}{middle}"
    else:
        form, output = PREFIX_FIRST, f"{marks.prefix}{prefix}{marks.suffix}{suffix}{marks.middle}{middle}"
    return found.size - 1, form, len(prefix), len(middle), output


def fill_in_middle(docs: DataFrame, seed: int = 1, rearranged: int = 90, suffix_first: int = 20,
                   marks: Marks = Marks(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n, form, prefix_chars, middle_chars, output) of every row.

    ``n`` counts the units of the text. Of 100 documents about ``rearranged`` are
    cut, and of 100 of these ``suffix_first`` have their suffix before their prefix
    (form "spm", otherwise "psm"). Cuts and forms follow from the seed and the id
    alone, so repeated rows give equal results; a null id counts as an empty one.
    Null texts are empty. Empty texts and those that contain a mark stay as they
    are (form "plain", no lengths).
    """
    marks.check()
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
                       F.sha2(key.cast("binary"), 256).alias("digest"))
    kind = rows.schema["id"].dataType
    schema = pa.schema([("id", to_arrow_type(kind)), ("n", pa.int64()), ("form", pa.string()),
                        ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_batches(((i, *rearrange(text, digest, marks, rearranged, suffix_first))
                           for i, text, digest in rows_of(batches)), schema)

    return rows.mapInArrow(run, f"id {kind.simpleString()}, n long, form string, prefix_chars long, "
                                "middle_chars long, output string")


def restored(output: Column, form: Column, marks: Marks = Marks()) -> Column:
    """The original text of an output."""
    part = F.split(output, "|".join(rf"\Q{mark}\E" for mark in marks), -1)
    return (F.when(form == PREFIX_FIRST, F.concat(part[1], part[3], part[2]))
            .when(form == SUFFIX_FIRST, F.concat(part[2], part[3], part[1])).otherwise(output))
