"""Chat conversations as training text that a parser reads back without loss.

A user's turn is ``[INST] text [/INST]``, an assistant's ``text</s>`` and that of
any other role ``[ROLE] name [TEXT] text [/ROLE]``. Control strings inside a text
are escaped, so that a tokenizer never takes them for marks, and every rendered
turn is parsed again and compared with its source. Turns end at their own marks, so a
conversation is the plain sequence of its turns, and each can be rendered,
stored and read on its own.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from riskbook.llm.batches import rows_of, to_batches

USER, ASSISTANT = "user", "assistant"
#: A control string, or one that backslashes already escape.
CONTROL = re.compile(r"([\[<])(\\*)(/?INST\]|/?ROLE\]|TEXT\]|/s>)")


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return CONTROL.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def _framed(role: str, text: str) -> tuple[str, int]:
    """The marked turn, and where its text begins."""
    if role == USER:
        return f"[INST] {text} [/INST]", 7
    if role == ASSISTANT:
        return f"{text}</s>", 0
    opening = f"[ROLE] {role} [TEXT] "
    return f"{opening}{text} [/ROLE]", len(opening)


def parse(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn; raises ValueError where the text isn't a sequence of marked turns."""
    turns, at = [], 0
    while at < len(formatted):
        if formatted.startswith("[INST] ", at):
            role, start, mark = USER, at + 7, " [/INST]"
        elif formatted.startswith("[ROLE] ", at):
            middle = formatted.index(" [TEXT] ", at + 6)
            role, start, mark = unescape(formatted[at + 7:middle]), middle + 8, " [/ROLE]"
        else:
            role, start, mark = ASSISTANT, at, "</s>"
        end = formatted.index(mark, start)
        turns.append((role, unescape(formatted[start:end])))
        at = end + len(mark)
    return turns


def render(role: str, text: str) -> tuple[str, int, int]:
    """The turn as training text, and the span in it that the loss covers (an assistant's text, else empty)."""
    own_text = escape(text)
    formatted, start = _framed(role if role in (USER, ASSISTANT) else escape(role), own_text)
    if parse(formatted) != [(role, text)]:
        raise ValueError(f"a turn of role {role!r} cannot be read back")
    return formatted, start, start + len(own_text) * (role == ASSISTANT)


def format_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """(conv_id, turn, formatted, loss_start, loss_end) for every row.

    The formatted turns of a conversation, by turn and then by their own text,
    make up its training text. Null roles and texts are empty; rows with a null
    conversation form one of their own, null turns come first and repeated rows
    repeat their turn.
    """
    rows = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                        F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit("")))
    kinds = [rows.schema[c].dataType for c in ("conv_id", "turn")]
    schema = pa.schema([("conv_id", to_arrow_type(kinds[0])), ("turn", to_arrow_type(kinds[1])),
                        ("formatted", pa.string()), ("loss_start", pa.int64()), ("loss_end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_batches(((c, t, *render(role, text)) for c, t, role, text in rows_of(batches)), schema)

    return rows.mapInArrow(run, f"conv_id {kinds[0].simpleString()}, turn {kinds[1].simpleString()}, "
                                "formatted string, loss_start long, loss_end long")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of every conversation, read back from its formatted turns.

    Returns (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars). Turns stream through their conversation's hashes in
    order, so a conversation of any length needs no more memory than a turn.
    """
    kind = formatted.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(kind)), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        current, n = None, 0
        for conv, text, start, end in rows:
            if n and conv != current:
                yield current, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars
                n = 0
            if not n:
                current, turns, loss, loss_chars, chars = conv, hashlib.sha256(), hashlib.sha256(), 0, 0
            (role, content), = parse(text)
            turns.update(f"{role}\n{content}\n".encode())
            learned = unescape(text[start:end])
            loss.update(learned.encode())
            n, loss_chars, chars = n + 1, loss_chars + len(learned), chars + len(text)
        if n:
            yield current, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_batches(digests(rows_of(batches)), schema)

    order = ["conv_id", "turn", "formatted"]
    return formatted.repartition("conv_id").sortWithinPartitions(*order).select(
        "conv_id", "formatted", "loss_start", "loss_end").mapInArrow(
        run, f"conv_id {kind.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, "
             "loss_sha256 string, formatted_chars long")
