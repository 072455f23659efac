"""Fill-in-the-middle samples against a plain-Python version.  All texts are made up."""

import hashlib
import random

from pyspark.sql import functions as F

from ordermill.llm.infill import fill_in_middle, restored


def expected(doc_id, text):
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * k: 8 * k + 8], 16) for k in range(4))
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(text), "plain", None, None, text
    if h4 % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_samples_match_plain_python_and_read_back(spark):
    draw = random.Random(1)
    letters = ["a", " ", "é", "€", "😀", "<", "P", "S>", "M", ">", "\n", "\0"]
    texts = [None, "", "a", "é", "😀" * 9, "<P>", "x<S>y", "<P<P", "😀é" * 100_000]
    texts += ["".join(draw.choice(letters) for _ in range(draw.randrange(40))) for _ in range(800)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x"), (3, "é", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, cut string").repartition(3)
    got = fill_in_middle(docs).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows)
    found = {r.doc_id: r for r in got}
    for doc_id, text, _ in rows:
        assert tuple(found[doc_id])[1:] == (*expected(doc_id, text or ""), text or "")
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).collect() == []


def test_all_or_no_texts_stay_plain(spark):
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"))
    forms = lambda **share: {r.form for r in fill_in_middle(docs, **share).collect()}
    assert forms(plain_percent=100) == {"plain"}
    assert forms(plain_percent=0, suffix_first_percent=100) == {"spm"}
