"""From raw documents to packed training sequences.

Every stage takes ``(spark, docs, folder)`` and returns what it keeps.
:func:`run` writes each stage's result as Parquet below the shared checkpoint
folder and reads it back, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.language import in_known_language
from ordermill.llm.mixing import mixed_documents
from ordermill.llm.near_copies import without_near_copies
from ordermill.llm.packing import pack, token_pieces
from ordermill.llm.passages import without_repeated_passages
from ordermill.llm.queries import default_tokenizer
from ordermill.llm.workspace import Workspace
from ordermill.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents mostly in one of the languages that the corpus is labelled with."""
    # Written here, because only inside of a workspace texts reach Python in small batches.
    with Workspace(spark, "language") as tables:
        return tables.keep(in_known_language(docs), "known")


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near copies."""
    return without_near_copies(docs)


def distinct_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the long passages that an earlier one has."""
    return without_repeated_passages(docs)


def weighted_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as a 5 : 2 : 1 mix of the sources takes them."""
    return mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document's tokens go in sequences of 4096."""
    pieces = token_pieces(docs, default_tokenizer())
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


STAGES = [
    ("language", known_language),
    ("near copies", distinct_documents),
    ("repeated passages", distinct_passages),
    ("source mix", weighted_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; returns the last one's result."""
    docs = read_table(spark, folder, "documents")
    with Workspace(spark, "corpus") as tables:
        for name, stage in STAGES[:-1]:
            docs = tables.store(stage(spark, docs, folder), name.replace(" ", "-"))
        return tables.keep(STAGES[-1][1](spark, docs, folder), "sequences")
