"""Near duplicates by SimHash: fingerprints within two bits of each other are linked.

A fingerprint is embedded as the bit counts of its thirty-two 2-bit segments.
The Manhattan distance of two embeddings never exceeds the bit distance of
their fingerprints, so linked fingerprints are at most two steps apart on that
grid and have a grid cell within one step of both. Each fingerprint is entered
in the cells within one step (65 at most, 49 on average), and only those that
share a cell with another go on to the exact test: two fingerprints differ by at most two bits if
and only if flipping at most one bit of each can give the same value. Linking
each holder of such a value to its smallest one keeps the links linear in the
number of fingerprints, however many copies a text has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskbook.llm.components import connected_components
from riskbook.llm.tables import lookup, save, small, without

HASH_SEED = 42
#: Shingles whose bits are unpacked at once.
BLOCK = 16_384


def fingerprint(text: bytes, shingle: int) -> int:
    """64-bit SimHash of a UTF-8 text over its word shingles, repeats included.

    A-Z count as a-z and words end at ASCII white space. A text of fewer words
    than a shingle is one shingle; without words the fingerprint is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    total = len(words) - size + 1
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.fromiter((digest(join(s), HASH_SEED) for s in zip(*(words[i:] for i in range(size)))),
                         dtype="<u8", count=total)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, total, BLOCK):
        part = hashes[start:start + BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle: int = 3) -> DataFrame:
    """(id, fingerprint) of each row; the fingerprint's 64 bits are held in a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py() or b"", shingle) for t in batch.column(1)),
                                 dtype="<u8", count=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view("<i8"))],
                                             names=["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def _bit_counts(value: Column) -> Column:
    """Ones in each 2-bit segment (00, 01 or 10), written in that segment."""
    lower = value.bitwiseAND(F.lit(0x5555555555555555))
    upper = F.shiftrightunsigned(value, 1).bitwiseAND(F.lit(0x5555555555555555))
    return lower.bitwiseXOR(upper).bitwiseOR(F.shiftleft(lower.bitwiseAND(upper), 1))


def _cells(prints: DataFrame) -> DataFrame:
    """Enter each fingerprint in its grid cell and those one step away."""
    steps = [F.col("at")]
    for i in range(0, 64, 2):
        ones = F.shiftrightunsigned("at", i).bitwiseAND(F.lit(3))
        # Counts 0 and 1 differ in the lower bit, counts 1 and 2 in both.
        between_0_and_1 = F.col("at").bitwiseXOR(F.shiftleft(F.lit(1).cast("long"), i))
        between_1_and_2 = F.col("at").bitwiseXOR(F.shiftleft(F.lit(3).cast("long"), i))
        steps += [F.when(ones < 2, between_0_and_1), F.when(ones > 0, between_1_and_2)]
    return prints.select("fingerprint", _bit_counts(F.col("fingerprint")).alias("at")).select(
        "fingerprint", F.explode(F.array(*steps)).alias("cell")).where("cell is not null")


def _flips(prints: DataFrame) -> DataFrame:
    """Each fingerprint with the values that flipping at most one of its bits gives."""
    bits = [F.shiftleft(F.lit(1).cast("long"), i) for i in range(64)]
    values = F.array(F.col("fingerprint"), *[F.col("fingerprint").bitwiseXOR(b) for b in bits])
    return prints.select("fingerprint", F.explode(values).alias("cell"))


def _shared(entries: DataFrame) -> DataFrame:
    """Entries whose cell holds several fingerprints, with the cell's smallest one."""
    cells = save(entries.groupBy("cell").agg(
        F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
        .where("low <> high").select("cell", "low"))
    return entries.join(small(cells), "cell")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """(id, fingerprint, component_id) of every row with an id.

    Fingerprints that differ by at most ``max_distance`` bits (0 or 2) are
    linked; component_id is the smallest id that links lead to. Null and empty
    texts have fingerprint 0, which is linked like any other. Rows without an
    id are left out; each row that repeats an id has its own fingerprint.
    """
    if max_distance not in (0, 2):
        raise ValueError("max_distance must be 0 or 2")
    prints = save(fingerprints(docs.where(F.col(id_col).isNotNull()), id_col, text_col, shingle))
    groups = save(prints.groupBy("fingerprint").agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies")))
    if max_distance:
        close = save(_shared(_cells(groups)).select("fingerprint").distinct())
        links = _shared(_flips(close)).select("fingerprint", "low")
        roots = connected_components(links)
        members = groups.join(roots, groups["fingerprint"] == roots["node"]).drop("node")
        lowest = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
        linked = members.join(lowest, "root").select("fingerprint", "component_id")
        groups = save(groups.join(linked, "fingerprint", "left").select(
            "fingerprint", "copies", F.coalesce("component_id", "first_id").alias("component_id")))
    else:
        groups = groups.withColumnRenamed("first_id", "component_id")
    return lookup(prints, groups, "fingerprint", "copies").select("id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """One document of each linked group, that of the smallest id; rows without an id stay."""
    found = near_duplicates(docs, id_col, text_col, shingle, max_distance)
    return without(docs, id_col, found.where("id <> component_id").select("id").distinct())
