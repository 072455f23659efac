"""Format conversations for training so that they can be read back exactly.

Every turn is written between marks that name its role.  A turn whose text or
role would be read back differently, because it holds a mark or the escape
sign, is written again with these escaped.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Begin and end of a turn by role; a role not listed is written out.
MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
ROLE, SAYS, END = "<|role|>", "<|says|>", "<|end|>"
ESCAPE = "\\"
CONTROLS = [m for pair in MARKS.values() for m in pair] + [ROLE, SAYS, END]

_CONTROL = "|".join(map(re.escape, CONTROLS))
_TO_ESCAPE = re.compile(rf"{re.escape(ESCAPE)}|{_CONTROL}")
_TOKEN = re.compile(rf"{re.escape(ESCAPE)}(.)|({_CONTROL})", re.DOTALL)
_ROLE_OF = {begin: role for role, (begin, _) in MARKS.items()}


def escaped(text: str) -> str:
    return _TO_ESCAPE.sub(lambda m: ESCAPE + m[0], text)


def _written(role: str, text: str) -> str:
    begin, end = MARKS.get(role, (f"{ROLE}{role}{SAYS}", END))
    return f"{begin}{text}{end}"


def parse(formatted: str) -> list[tuple[str, str]]:
    """``(role, text)`` of every turn.  Raises ``ValueError`` where the marks don't fit.

    turn = begin text end | ROLE role SAYS text END
    """
    turns: list[tuple[str, str]] = []
    role, closing, text, at = None, None, [], 0
    for m in _TOKEN.finditer(formatted):
        text.append(formatted[at: m.start()])
        at = m.end()
        if m[1] is not None:
            text.append(m[1])
        elif closing is None and not any(text) and (m[2] in _ROLE_OF or m[2] == ROLE):
            role, closing = _ROLE_OF.get(m[2]), SAYS if m[2] == ROLE else MARKS[_ROLE_OF[m[2]]][1]
            text = []
        elif m[2] == closing == SAYS:
            role, closing, text = "".join(text), END, []
        elif m[2] == closing:
            turns.append((role, "".join(text)))
            closing, text = None, []
        else:
            raise ValueError(f"unexpected {m[2]} at {m.start()}")
    if closing is not None or at != len(formatted):
        raise ValueError("a turn has no end")
    return turns


def format_turn(role: str | None, text: str | None) -> str:
    """A turn that :func:`parse` reads back; null role and text count as empty."""
    role, text = role or "", text or ""
    plain = _written(role, text)
    try:
        if parse(plain) == [(role, text)]:
            return plain
    except ValueError:
        pass
    return _written(role if role in MARKS else escaped(role), escaped(text))


def _formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        roles, texts = batch.column(batch.num_columns - 2), batch.column(batch.num_columns - 1)
        lines = [format_turn(r.as_py(), t.as_py()) for r, t in zip(roles, texts)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(lines, pa.string())], names=["conv_id", "turn", "formatted"])


def format_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn`` and ``formatted`` for every row of ``conv_id``, ``turn``, ``role``, ``text``.

    A conversation's training text is its ``formatted`` turns in order, with
    nothing between.  Turns are formatted one by one, so a conversation may
    have any number of them.  Other columns are dropped, and rows repeated in
    full are turns of their own.
    """
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text").mapInArrow(
        _formatted, "conv_id long, turn long, formatted string")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of each conversation; its turns arrive together and in order."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    current, n, chars, size, every, loss = None, 0, 0, 0, hashlib.sha256(), hashlib.sha256()

    def row() -> pa.RecordBatch:
        values = [current, n, every.hexdigest(), chars, loss.hexdigest(), size]
        return pa.RecordBatch.from_arrays([pa.array([v], pa.string() if isinstance(v, str) else pa.int64()) for v in values], names=names)

    for batch in batches:
        for conv_id, formatted in zip(batch.column(0).to_pylist(), batch.column(1)):
            if n and conv_id != current:
                yield row()
                n, chars, size, every, loss = 0, 0, 0, hashlib.sha256(), hashlib.sha256()
            current, formatted = conv_id, formatted.as_py()
            size += len(formatted)
            for role, text in parse(formatted):
                n += 1
                every.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                if role == "assistant":
                    chars += len(text)
                    loss.update(text.encode("utf-8", "surrogatepass"))
    if n:
        yield row()


def read_back(formatted: DataFrame) -> DataFrame:
    """What the formatted turns say: per conversation the number of turns, digests
    of all turns and of the text under the loss (the assistant's), and lengths.

    Turns are read one after another, so memory doesn't grow with a
    conversation.  Turns with the same number are ordered by what they say.
    """
    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted").select(
        "conv_id", "formatted").mapInArrow(
        _read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
