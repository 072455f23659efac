"""The training-text operators applied to the tables of a data folder.

Each function takes ``(spark, folder)`` and reads ``<folder>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.infill import fill_in_middle, restored
from ordermill.llm.language import predicted_language, train
from ordermill.llm.merges import text_of, token_ids
from ordermill.llm.mixing import mix_sources
from ordermill.llm.near_copies import near_copies
from ordermill.llm.packing import pack, token_pieces
from ordermill.llm.pages import main_text
from ordermill.llm.passages import repeated_passages
from ordermill.llm.quality import robust_outliers
from ordermill.llm.retrieval import scaled, top_products
from ordermill.sources.tables import read_table


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's file, the word tokenizer's by default, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from each document when sources are mixed 5 : 2 : 1, in turn."""
    return mix_sources(read_table(spark, folder, "documents"), weights=(5, 2, 1), max_epochs=3).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def pack_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Place of every document's pieces in sequences of 4096 tokens, with a checksum of its ids."""
    pieces = token_pieces(read_table(spark, folder, "documents"), tokenizer or default_tokenizer())
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too."""
    return repeated_passages(read_table(spark, folder, "documents")).select("doc_id", "source_id", "begin", "end")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document.

    A fifth of the documents, chosen by a checksum of the id, is held out: the
    model never sees their labels.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = predicted_language(train(docs.where(~held_out), other=False), F.col("text"))
    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether quality rules keep it."""
    return robust_outliers(read_table(spark, folder, "documents"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share at least 85% of their 4-word shingles."""
    return near_copies(read_table(spark, folder, "documents"), width=4, percent=85).select(
        "doc_id", "n_shingles", "component_id")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 largest inner products for every hundredth embedding."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", scaled(F.col("embedding")).alias("values"))
    return top_products(vectors, F.col("vec_id") % 100 == 0, k=10)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length."""
    return main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle sample: its form, cuts, and checksums of the sample and of the text read back."""
    samples = fill_in_middle(read_table(spark, folder, "documents"))
    return samples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                          F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def document_piece_ids(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Number and checksum of every document's token ids, and a checksum of the text decoded from them."""
    model = model or default_tokenizer("piece_bpe_32k.model")
    ids = read_table(spark, folder, "documents").select("doc_id", token_ids(F.col("text"), model).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                      F.sha2(text_of(F.col("ids"), model), 256).alias("decoded_sha256"))
