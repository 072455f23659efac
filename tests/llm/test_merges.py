"""Token ids against the library that defines them.  All texts are made up."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ordermill.llm import merges

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PARTS = ["a", "e", "t", "th", "ing", "the", "xx", "▁", " ", "  ", "\n", "\t", "\r", "\0", ".", "(", "...", "=", "-", "'s", "0", "12", "é", "ß",
         "²", "”", "世", "界", "😀", "�", "<s>", "</s>", "<0x0A>"]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def mixed_text(seed, n):
    draw = random.Random(seed)
    return "".join(draw.choice(PARTS) for _ in range(n))


def ids(encoder, texts):
    return [np.frombuffer(one, "<i4").tolist() for one in encoder.encode(texts)]


def test_ids_equal_those_of_the_library(library):
    texts = ["", " ", "\n", "   a", "a" * 9_000, " " * 9_000, mixed_text(0, 20_000), "".join(random.Random(1).choices("abcdeth世", k=20_000))]
    texts += [mixed_text(seed, seed % 40) for seed in range(4_000)]
    assert ids(merges.MergeEncoder(library), texts) == library.encode(texts)


def test_longest_piece_first_is_not_always_right(library):
    """The case that needs a step back: the longest first piece does not belong to the result."""
    encoder = merges.MergeEncoder(library)
    texts = ["▁" + "".join(random.Random(seed).choices("aeinorst", k=12)) for seed in range(300)]
    pieces, ends = encoder.split(texts)
    stepped_back = 0
    for text, found in zip(texts, np.split(pieces, ends[:-1])):
        assert found.tolist() == library.encode(text[1:])
        stepped_back += len(encoder.names[found[0]]) < max(len(p) for p in encoder.names.values() if text.startswith(p))
    assert stepped_back


def test_little_memory_changes_nothing(library, monkeypatch):
    for name, value in {"PAIRS": 4, "STRETCHES": 2, "STRETCH_CHARS": 3, "TEXT_CHARS": 50, "SLOTS": 8}.items():
        monkeypatch.setattr(merges, name, value)
    texts = [mixed_text(seed, 30 * seed) for seed in range(20)]
    assert ids(merges.MergeEncoder(library), texts) == library.encode(texts)


def test_columns_of_ids_and_texts(spark, library):
    texts = [None, "", "a", "a", " two  words\n", mixed_text(7, 500)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    encoded = rows.select("doc_id", merges.token_ids(F.col("text"), MODEL).alias("ids"))
    for row in encoded.withColumn("back", merges.text_of(F.col("ids"), MODEL)).collect():
        wanted = library.encode(texts[row.doc_id] or "") + [library.eos_id()]
        assert row.ids == wanted and row.back == library.decode(wanted)
    assert encoded.limit(0).collect() == []
