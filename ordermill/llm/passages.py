"""Find passages that repeat, exactly or nearly, across documents.

However the allowed changes are spread over a passage, some run of words stays
whole.  Among the hashes of shorter runs within it the smallest is the same in
both documents, so documents are grouped by such minima.  Every document of a
group is compared with the first one and the one before it.

A common phrase can put documents without the passage in those two places.  So
where three or more documents share a minimum, whole windows of a passage's least
length are also looked up, and the first document that has one is compared too:

* each run of words by its own hash, which finds exact repeats however common
  their phrases are;
* the smallest shingles of each window under two hash functions together, for
  many pairs of functions.  A passage with changed words keeps most of them,
  while a document that only has a phrase seldom has both.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.shingles import WordHashes, mix, windows
from ordermill.llm.text import WORD
from ordermill.llm.workspace import Workspace

#: Low bits of a hash that hold the shingle's place while minima are found.
PLACE_BITS = 24
PLACES = 1 << PLACE_BITS


#: Pairs of hash functions under which windows of a passage's least length are looked up.
PAIRS = 16
#: Windows of a text for which this is done at once, about, which bounds memory.
PAIRED = 1 << 15
FACTORS = np.array([0x9E3779B97F4A7C15 + 2 * k * 0x5851F42D4C957F2D & 0xFFFFFFFFFFFFFFFF for k in range(PAIRS + 1)], np.uint64)


def sliding_minima(values: np.ndarray, least: int) -> np.ndarray:
    """The smallest of each ``least`` values in a row (last axis), from minima of runs that double in length."""
    span = 1
    while 2 * span <= least:
        values = np.minimum(values[..., :-span], values[..., span:])
        span *= 2
    rest = least - span
    return np.minimum(values[..., : values.shape[-1] - rest], values[..., rest:])


def compact_windows(shingles: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place, begin and end of every node of the Cartesian tree over ``shingles``
    that spans at least ``least`` of them.

    A node spans that much exactly if it is the minimum of some stretch of
    ``least`` shingles, so sliding minima find these nodes without the rest of
    the tree.
    """
    n = len(shingles)
    if n < least:
        return (np.empty(0, np.int64),) * 3
    place = np.uint64(PLACES - 1)
    keyed = (shingles & ~place) | np.arange(n, dtype=np.uint64)
    smallest = sliding_minima(keyed, least)
    begins = np.flatnonzero(np.append(True, smallest[1:] != smallest[:-1]))
    ends = np.append(begins[1:], len(smallest)) + least - 1
    return (smallest[begins] & place).astype(np.int64), begins, ends


def unchanged_words(least: int, percent: int, width: int) -> int:
    """Words in a row that a passage and its source have in common, at least.

    A changed word costs ``width`` shingles and a missing one ``width - 1``,
    which limits the places where a passage of any length is broken.
    """
    def longest(n: int) -> int:
        common = -(-percent * n // 100)
        return -(-common // ((n - common) // max(width - 1, 1) + 1))
    return min(map(longest, range(least, 20 * least))) + width - 1


def _windows(batches: Iterator[pa.RecordBatch], unchanged: int) -> Iterator[pa.RecordBatch]:
    """Per document: the key of each window, and its first and last word in one number."""
    hashes, run = WordHashes(), (unchanged + 1) // 2
    for batch in batches:
        keys, reaches = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for text in batch.column(2):
            words = hashes.of(text.as_py())
            runs = windows(words, run) if len(words) >= unchanged else words[:0]
            at, begins, ends = compact_windows(runs, unchanged - run + 1)
            keys.append(runs[at])
            reaches.append(begins * PLACES + ends + run - 1)
        offsets = pa.array(np.cumsum([0, *map(len, keys[1:])], dtype=np.int32))
        lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x).view(np.int64))) for x in (keys, reaches)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *lists], names=["doc", "text_key", "keys", "reaches"])


def long_runs(shingles: np.ndarray, width: int, length: int) -> np.ndarray:
    """A hash for each run of ``length`` words, from the ``shingles`` of ``width`` words that cover it."""
    n = len(shingles) - length + width
    total = np.full(max(n, 0), length, np.uint64)
    for begin in sorted({*range(0, length - width, width), length - width}):
        total = mix(total + shingles[begin: begin + len(total)])
    return total


def paired_minima(shingles: np.ndarray, least: int, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys of the ``wanted`` windows for all pairs of hash functions, and where each key begins."""
    shingles, places = shingles[wanted[0]: wanted[-1] + least], wanted - wanted[0]
    # Shingles are hashes already, so an odd factor is enough to order them anew.
    smallest = sliding_minima(shingles * FACTORS[:, None], least)[:, places]
    changed = np.ones(smallest.shape, bool)
    np.not_equal(smallest[:, 1:], smallest[:, :-1], out=changed[:, 1:])
    pair, at = np.nonzero(changed[:-1] | changed[1:])
    return mix(smallest[pair, at] + mix(smallest[pair + 1, at])), wanted[at]


def _runs(batches: Iterator[pa.RecordBatch], min_words: int, width: int, unchanged: int) -> Iterator[pa.RecordBatch]:
    """Keys and places of windows of ``min_words`` words: one for each run inside
    what a document shares, and the paired minima of windows that hold enough of it."""
    hashes = WordHashes()
    for batch in batches:
        for doc, key, text, reaches in zip(*batch.columns):
            words = hashes.of(text.as_py())
            spans = reaches.values.to_numpy()
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, spans // PLACES, 1)
            np.add.at(change, spans % PLACES, -1)
            alone = np.concatenate(([0], np.cumsum(np.cumsum(change)[:-1] == 0)))
            unshared = alone[min_words:] - alone[:-min_words]
            at, near = np.flatnonzero(unshared == 0), np.flatnonzero(unshared <= min_words - unchanged)
            if len(near):
                shingles = windows(words, width)
                found = [(long_runs(shingles, width, min_words)[at], at), *(
                    paired_minima(shingles, min_words - width + 1, some) for some in np.array_split(near, 1 + len(near) // PAIRED))]
                runs, at = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(runs.view(np.int64)), pa.array(np.full(len(at), doc.as_py())),
                     pa.array(np.full(len(at), key.as_py())), pa.array(at)], names=["run", "doc", "text_key", "begin"])


def packed(shingles: np.ndarray) -> np.ndarray:
    """The lower 48 bits of each shingle as a row of bytes, enough to tell the shingles of two documents apart."""
    return shingles.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)[:, :6]


def unpacked(data: bytes) -> np.ndarray:
    whole = np.zeros((len(data) // 6, 8), np.uint8)
    whole[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return whole.view("<u8").ravel()


def matching_stretches(a: np.ndarray, b: np.ndarray, least: int, percent: int) -> list[tuple[int, int]]:
    """Stretches of ``a`` of at least ``least`` shingles, ``percent`` of them also in ``b``.

    They begin and end with common shingles, unless they need their neighbours
    to be long enough.  Every stretch that meets the share has its common
    shingles in one of those returned; none of these lies inside another.
    """
    if not len(a) or not len(b):
        return []
    ordered = np.sort(b)
    common = ordered[np.minimum(np.searchsorted(ordered, a), len(b) - 1)] == a
    edges = np.flatnonzero(np.diff(np.concatenate(([0], common.view(np.int8), [0]))))
    begins, ends = edges[::2], edges[1::2]
    if len(a) < least or not len(begins):
        return []
    # A stretch has the share if its score, the difference of two sums, isn't negative.
    count = np.concatenate(([0], np.cumsum(common)))
    score = 100 * count - percent * np.arange(len(a) + 1)
    furthest = np.maximum.accumulate(score[ends][::-1])
    last = len(ends) - 1 - np.searchsorted(furthest, score[begins])
    found, reached = [], -1
    for s, j in zip(begins.tolist(), last.tolist()):
        e = int(ends[j])
        if j > reached and 100 * (count[e] - count[s]) >= percent * least:
            reached = j
            end = max(e, min(s + least, len(a)))
            found.append((min(s, end - least), end))
    return found


def _stretches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The shingles that each request asks for.  A document's text comes before its requests."""
    hashes, doc, shingles = WordHashes(), None, np.empty(0, np.uint64)
    text = None
    for batch in batches:
        owners, texts = batch.column("doc"), batch.column("text")
        wanted = [batch.column(c).to_pylist() for c in ("text_key", "link", "side", "begin", "end")]
        rows = []
        for i, (key, link, side, begin, end) in enumerate(zip(*wanted)):
            if link is None:
                doc, text, shingles = (owners[i].as_py(), key), texts[i], None
            elif (owners[i].as_py(), key) == doc:
                if shingles is None:
                    shingles = packed(windows(hashes.of(text.as_py()), width))
                rows.append((link, side, begin, shingles[begin:end].tobytes()))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.binary()))],
                                             names=["link", "side", "begin", "shingles"])


def _compared(batches: Iterator[pa.RecordBatch], width: int, least: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Passages of the later document of each link."""
    for batch in batches:
        links, offsets, a, b = (c.to_pylist() for c in batch.columns)
        rows = [(link, offset + s, offset + e + width - 1) for link, offset, x, y in zip(links, offsets, a, b)
                for s, e in matching_stretches(unpacked(x), unpacked(y), least, percent)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], names=["link", "begin", "end"])


def _shared_windows(docs: DataFrame, owners: DataFrame, unchanged: int) -> DataFrame:
    """Documents with a window under the same key: ``a``, ``a_key``, ``a_reach``, and the same of the earlier ``b``.

    Every document of a key is paired with the first and with the one before
    it, so the pairs of a key grow with its documents, not with their square.
    ``crowded`` tells that others have the key too, so that pairs may be missing.
    """
    found = docs.mapInArrow(lambda b: _windows(b, unchanged), "doc long, text_key long, keys array<long>, reaches array<long>")
    keyed = found.join(owners, ["doc", "text_key"], "left_semi").select(
        "doc", "text_key", F.explode(F.arrays_zip("keys", "reaches")).alias("w")).select(
        F.col("w.keys").alias("key"), F.struct("doc", "text_key", F.col("w.reaches").alias("reach")).alias("a"))
    same_key = Window.partitionBy("key").orderBy("a")
    return (keyed.withColumns({"first": F.first("a").over(same_key), "before": F.lag("a").over(same_key),
                               "crowded": F.lag("a", 2).over(same_key).isNotNull()})
            .where("first.doc != a.doc").select("a", "crowded", F.explode(F.array("first", "before")).alias("b")).where("b.doc != a.doc")
            .select("crowded", *[F.col(f"{s}.{c}").alias(n) for s in "ab" for c, n in (("doc", s), ("text_key", f"{s}_key"), ("reach", f"{s}_reach"))])
            .distinct())


def _first_holders(tables: Workspace, docs: DataFrame, shared: DataFrame, min_words: int, width: int, unchanged: int) -> DataFrame:
    """For every window of ``min_words`` words where many documents share something, the first document that has it too."""
    spans = shared.where("crowded").select(F.explode(F.array(*[F.struct(
        F.col(s).alias("doc"), F.col(f"{s}_key").alias("text_key"), F.col(f"{s}_reach").alias("reach")) for s in "ab"])).alias("s")).select("s.*")
    spans = spans.groupBy("doc", "text_key").agg(F.collect_set("reach").alias("reaches"))
    runs = tables.store(docs.join(spans, ["doc", "text_key"]).select("doc", "text_key", "text", "reaches").mapInArrow(
        lambda b: _runs(b, min_words, width, unchanged), "run long, doc long, text_key long, begin long"), "runs").withColumn(
        "reach", F.col("begin") * (PLACES + 1) + min_words)
    firsts = runs.groupBy("run").agg(F.min(F.struct("doc", "text_key", "reach")).alias("b"), F.max("doc").alias("last")).where("last != b.doc")
    return runs.join(firsts, "run").where("doc != b.doc").select(
        F.col("doc").alias("a"), F.col("text_key").alias("a_key"), F.col("reach").alias("a_reach"),
        F.col("b.doc").alias("b"), F.col("b.text_key").alias("b_key"), F.col("b.reach").alias("b_reach"))


def repeated_passages(docs: DataFrame, min_words: int = 50, width: int = 5, percent: int = 80,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages that an earlier document has too.

    One row per passage and earlier document: ``doc_id``, ``text_key`` (hash of
    its text), ``begin`` and ``end`` (words, from 0, end excluded) and
    ``source_id`` (the earlier document).  A passage has at least ``min_words``
    words, and at least ``percent`` percent of its runs of ``width`` words occur
    in the earlier one.  Letter case (A-Z) doesn't matter.  Documents are
    ordered by id; the first that has a passage keeps it and isn't listed.

    A document whose whole text an earlier one has is listed once, from its
    first to its last word.  A null text, or one under ``min_words`` words,
    repeats nothing.  Rows with a null id are left out.  Rows that share an id
    don't repeat each other.  Without repeats the result is empty.
    """
    least = min_words - width + 1
    docs = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    with Workspace(docs.sparkSession, "passages") as tables:
        # Equal texts are compared once, as the first document that has them.
        texts = tables.store(docs.select("doc", "text_key", F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words"))
                             .where(F.col("n_words") >= min_words).distinct(), "texts")
        owners = texts.groupBy("text_key").agg(F.min("doc").alias("owner"))
        owned = tables.store(texts.join(owners, "text_key"), "owners")
        unchanged = unchanged_words(least, percent, width)
        shared = tables.store(_shared_windows(docs, owned.where("doc = owner").select("doc", "text_key"), unchanged), "shared-windows")
        reach = {"begin": lambda c: F.shiftright(c, PLACE_BITS), "end": lambda c: F.col(c).bitwiseAND(PLACES - 1)}
        links = shared.drop("crowded").union(_first_holders(tables, docs, shared, min_words, width, unchanged)).groupBy("a", "a_key", "b", "b_key").agg(
            *[(F.min if k == "begin" else F.max)(f(f"{s}_reach")).alias(f"{s}_{k}") for s in "ab" for k, f in reach.items()])
        links = tables.store(links.withColumn("link", F.xxhash64("a", "a_key", "b", "b_key")), "links")

        requests = links.select(F.explode(F.array(*[F.struct(
            F.col(s).alias("doc"), F.col(f"{s}_key").alias("text_key"), "link", F.lit(i).alias("side"),
            F.greatest(2 * F.col(f"{s}_begin") - F.col(f"{s}_end") - least, F.lit(0)).alias("begin"),
            (2 * F.col(f"{s}_end") - F.col(f"{s}_begin") + least).alias("end")) for i, s in enumerate("ab")])).alias("r")).select("r.*")
        asked = docs.unionByName(requests, allowMissingColumns=True).repartition("doc").sortWithinPartitions(
            "doc", "text_key", F.col("link").asc_nulls_first())
        stretches = tables.store(asked.mapInArrow(
            lambda b: _stretches(b, width), "link long, side int, begin long, shingles binary"), "stretches")
        side = lambda i: stretches.where(F.col("side") == i)
        compared = side(0).select("link", "begin", F.col("shingles").alias("a")).join(
            side(1).select("link", F.col("shingles").alias("b")), "link")
        found = compared.mapInArrow(lambda b: _compared(b, width, least, percent), "link long, begin long, end long")

        passages = found.join(links, "link").select(
            F.col("a").alias("doc_id"), F.col("a_key").alias("text_key"), "begin", "end", F.col("b").alias("source_id"))
        whole = owned.where("doc != owner").select(
            F.col("doc").alias("doc_id"), "text_key", F.lit(0).cast("long").alias("begin"), F.col("n_words").alias("end"),
            F.col("owner").alias("source_id"))
        return tables.keep(passages.union(whole).distinct(), "passages")


def _cut(text: pd.Series, spans: pd.Series) -> pd.Series:
    """Texts without the given runs of words; null where there are none."""
    def one(t: str | None, runs: np.ndarray | None) -> str | None:
        if t is None or runs is None:
            return None
        ends = [m.span() for m in re.finditer(WORD, t)]
        kept, at = [], 0
        for run in sorted(runs, key=lambda r: (r["begin"], r["end"])):
            begin, end = ends[run["begin"]][0], ends[min(run["end"], len(ends)) - 1][1]
            if begin > at:
                kept.append(t[at:begin])
            at = max(at, end)
        return "".join([*kept, t[at:]])
    return pd.Series([one(t, r) for t, r in zip(text, spans)], dtype=object)


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with every repeated passage cut from all but the first document that has it.

    White space around a cut stays.  A document without a word left goes;
    documents that repeat nothing are unchanged.
    """
    spans = repeated_passages(docs, id_col=id_col, text_col=text_col, **options).groupBy(
        F.col("doc_id").alias("_passage_id"), F.col("text_key").alias("_passage_text")).agg(
        F.collect_set(F.struct("begin", "end")).alias("_passage_spans"))
    joined = docs.join(spans, (docs[id_col].cast("long") == spans["_passage_id"]) & (F.xxhash64(docs[text_col]) == spans["_passage_text"]), "left")
    cut = F.pandas_udf(_cut, "string")(F.when(F.col("_passage_spans").isNotNull(), docs[text_col]), F.col("_passage_spans"))
    # Written here, because only inside of a workspace texts reach Python in small batches.
    with Workspace(docs.sparkSession, "passages") as tables:
        return tables.keep(
            joined.withColumn("_passage_cut", cut).where(F.col("_passage_cut").isNull() | F.col("_passage_cut").rlike(WORD))
            .select(*[F.coalesce("_passage_cut", docs[c]).alias(c) if c == text_col else docs[c] for c in docs.columns]), "cut")
