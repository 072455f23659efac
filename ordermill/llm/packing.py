"""Pack tokenized documents into as few sequences of fixed length as possible.

Only the number of pieces of each length decides how to pack, so a histogram
with at most one entry per length goes to the driver and comes back as
patterns (see :mod:`ordermill.llm.cutting`).  Pieces then find their place on
their own: the n-th piece of a length takes the n-th slot of that length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordermill.llm.cutting import Pattern, patterns
from ordermill.llm.positions import with_starts
from ordermill.llm.tokens import WordTokens
from ordermill.llm.workspace import Workspace


def _pieces(batches: Iterator[pa.RecordBatch], definition: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    tokens, end, width = WordTokens(Tokenizer.from_str(definition)), np.array([end_id], "<u4").tobytes(), 4 * capacity
    for batch in batches:
        rows = []
        for i, text in enumerate(batch.column(1)):
            ids = tokens.of(text.as_py()) + end
            rows += [(i, k, ids[at: at + width]) for k, at in enumerate(range(0, len(ids), width))]
        of, piece, ids = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(of, pa.int64())), pa.array(piece, pa.int32()), pa.array(ids, pa.binary())],
            names=["doc_id", "piece", "ids"])


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` of every piece.

    A document's ids are those of its text, then ``end_id``; a null text has
    only the latter.  Documents over ``capacity`` ids are cut into pieces of
    that length and a shorter last one.  ``ids`` holds unsigned 32-bit numbers,
    little-endian.  ``tokenizer`` is the path of a tokenizer's JSON file.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        lambda b: _pieces(b, definition, capacity, end_id), f"doc_id {kind}, piece int, ids binary").select(
        "doc_id", "piece", (F.col("piece") * F.lit(capacity).cast("long")).alias("start"),
        F.floor(F.octet_length("ids") / 4).cast("long").alias("length"), "ids")


def slots(packed: list[tuple[int, Pattern]]) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first slot, slots, slots per
    sequence, first sequence, offset), slots numbered from 0 within a length."""
    rows, taken, sequence = [], {}, 0
    for times, pattern in packed:
        offset = 0
        for length, n in pattern:
            first = taken.get(length, 0)
            rows.append((length, first, times * n, n, sequence, offset))
            taken[length] = first + times * n
            offset += length * n
        sequence += times
    return rows


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    The pieces of a sequence follow each other from 0 without a gap.  Other
    columns are carried along; rows repeated in full get places of their own.
    """
    spark = pieces.sparkSession
    with Workspace(spark, "packing") as tables:
        pieces = tables.store(pieces.withColumn("_key", F.xxhash64(*pieces.columns)), "pieces")
        counts = np.zeros(capacity + 1, np.int64)
        for row in pieces.groupBy("length").count().collect():  # at most ``capacity`` rows
            counts[row["length"]] = row["count"]
        groups = spark.createDataFrame([(k, int(counts[k])) for k in np.flatnonzero(counts).tolist()], "length long, _rows long")
        places = spark.createDataFrame(
            slots(patterns(counts, capacity)), "_length long, _first long, _slots long, _each long, _sequence long, _offset long")
        ranked = with_starts(pieces.join(groups, "length"), "length", F.col("_rows"), "_key", [], F.lit(1).cast("long"), "_rank")
        slot = F.col("_rank") - F.col("_first")
        placed = ranked.join(places, (F.col("length") == F.col("_length")) & (slot >= 0) & (slot < F.col("_slots")))
        return tables.keep(placed.select(
            *[c for c in pieces.columns if c != "_key"],
            (F.col("_sequence") + F.floor(slot / F.col("_each"))).alias("sequence_id"),
            (F.col("_offset") + slot % F.col("_each") * F.col("length")).alias("offset")), "placed")
