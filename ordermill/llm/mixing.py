"""Mix sources of documents to target weights.

Every document gets a hash-random key.  Within each source the documents are
laid end to end in key order, their start positions coming from distributed
prefix sums of word counts, and the mix takes exactly the source's budget from
the front, going through the source again when the budget exceeds its size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.positions import with_starts
from ordermill.llm.text import SPACE, word_count
from ordermill.llm.workspace import Workspace

def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code-point order, null last, take the weights in turn.  All
    words together are shared by weight; no target exceeds ``max_epochs``
    times its source, and what is cut off is shared again by weight.  The
    result of that resharing is one common level: a source gets the smaller of
    its cap and ``weight * level``.  With sources ordered by cap per weight,
    the level is the largest of the levels found by taking each prefix of
    them as capped.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("_cap_per_weight", "_rank")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    return (
        sizes.withColumn("_rank", F.row_number().over(by_name))
        .withColumn("_weight", F.get(cycle, (F.col("_rank") - 1) % len(weights)))
        .withColumn("_cap", F.col("source_size") * float(max_epochs))
        .withColumn("_cap_per_weight", F.col("_cap") / F.col("_weight"))
        .withColumn("_level", (
            (F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
            / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))))
        .withColumn("target", F.least("_cap", F.col("_weight") * F.max("_level").over(everything)))
        .drop("_weight", "_cap", "_cap_per_weight", "_level")
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: int = 3,
                seed: int = 0, id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text") -> DataFrame:
    """Words that the mix takes from every document.

    Returns one row per input row: ``doc_id``, ``source``, ``text_key`` (hash
    of the text), ``size``, ``source_size``, ``target`` (of the source) and
    ``taken``.  ``taken`` counts repeats, is at most ``max_epochs * size`` and
    adds up to the rounded target of each source.  Only the last document of a
    source's last pass may be taken in part.

    A null text or source is allowed: a null text has size 0, and null is a
    source of its own.  Rows repeated in full are separate documents.  Other
    columns of ``docs`` are ignored.  The same rows give the same mix,
    however they are split into files.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                       F.xxhash64(text_col).alias("text_key"), word_count(F.col(text_col)).alias("size"))
    with Workspace(docs.sparkSession, "mix") as tables:
        sized = tables.store(docs.withColumn("_key", F.xxhash64(F.lit(seed), "doc_id", "text_key")), "sized")
        sources = source_targets(
            sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_rows")),
            weights, max_epochs)
        sources = tables.store(sources.withColumnRenamed("source", "_source"), "sources")

        placed = with_starts(
            sized.join(sources, F.col("source").eqNullSafe(F.col("_source"))),
            "_rank", F.col("_rows"), "_key", ["doc_id", "size"], F.col("size"))
        budget = F.round("target").cast("long")
        passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
        rest = budget - passes * F.col("source_size")
        taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("start")))
        mixed = placed.select(
            "doc_id", "source", "text_key", "size", "source_size", "target",
            taken.cast("long").alias("taken"))
        return tables.keep(mixed, "mixed")


def first_words(text: Column, n: Column) -> Column:
    """``text`` up to the end of its ``n``-th word, white space unchanged."""
    ends = F.split(text, rf"(?<=[^\x20\x09-\x0D])(?={SPACE})")
    return F.array_join(F.slice(ends, F.lit(1), n.cast("int")), "")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix: ``docs`` with each row as often as the mix takes it.

    A row taken in part has its text cut after the last word taken.  Rows the
    mix leaves out, and rows without a word, are absent.  Rows repeated in
    full share equally what is taken from them.  Columns stay as they are.
    """
    mixed = mix_sources(docs, **options)
    shares = mixed.groupBy(F.col("doc_id").alias("_mix_id"), F.col("source").alias("_mix_src"),
                           F.col("text_key").alias("_mix_text")).agg(
        F.max("size").alias("_mix_size"), F.floor(F.avg("taken")).alias("_mix_taken")).where("_mix_taken > 0")
    id_col, source_col = options.get("id_col", "doc_id"), options.get("source_col", "source")
    text_col = options.get("text_col", "text")
    joined = docs.join(
        shares, docs[id_col].eqNullSafe(F.col("_mix_id")) & docs[source_col].eqNullSafe(F.col("_mix_src"))
        & (F.xxhash64(docs[text_col]) == F.col("_mix_text")))
    copies = F.ceil(F.col("_mix_taken") / F.col("_mix_size")).cast("int")
    words = F.least(F.col("_mix_size"), F.col("_mix_taken") - F.col("_mix_copy") * F.col("_mix_size"))
    cut = F.when(words < F.col("_mix_size"), first_words(docs[text_col], words)).otherwise(docs[text_col])
    return joined.withColumn("_mix_copy", F.explode(F.sequence(F.lit(0), copies - 1))).select(
        *[cut.alias(c) if c == text_col else docs[c] for c in docs.columns])
