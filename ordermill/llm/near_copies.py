"""Exact Jaccard self-join of documents on word shingles.

Two documents link when their shingle sets overlap by at least a given share.
No link is lost and no group of documents is compared pair by pair unless its
members share part of their sets:

1. All sets order their shingles from rare to common.  Sets that link share one
   of their rarest, so grouping these by hash and size band finds every link,
   while a passage that many documents have rarely brings them together.  How
   common a shingle is comes from a table of counters of fixed size; a rough
   count costs time, not links.
2. Inside such a group, hashed bitmaps bound the overlap of two sets from
   above.  Pairs that pass are candidates, and a group passes on no more of them
   than it takes to connect its members.  Very large groups are connected whole.
3. Candidates form clusters, which are cut into tiles of similar size.  Pairs
   inside two tiles that pass the bound on larger bitmaps have their sorted
   arrays intersected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.components import components
from ordermill.llm.shingles import WordHashes, mix, windows
from ordermill.llm.workspace import Workspace

#: Documents in a tile.
TILE = 256
#: Members up to which a group under one shingle is compared pair by pair.
GROUP = 1000
#: Candidates whose ids are sent to every task, so that other texts stay where they are.
SENT_IDS = 1_000_000
#: Shingles for each bucket of hashes, and hashes that a task packs at once.
BUCKET = 1_000_000
PACKED = 400_000
#: Counters that tell common shingles from rare ones, and the slices they are added up in.
SLOTS = 1 << 21
SLICES = 64
SET_COLUMNS = ["doc_id", "text_key", "n_shingles", "member", "bitmap", "slice", "counts"]


def band_start(band: int, percent: int) -> int:
    """The smallest set size of a band.  Sets that link are at most one band apart."""
    return int(np.ceil((100.5 / percent) ** band))


def band_of(size: int, percent: int) -> int:
    band = int(np.log(size) / np.log(100.5 / percent)) + 1
    while band_start(band, percent) > size:
        band -= 1
    return band


def rarest(shingles: np.ndarray, levels: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of a set's rarest shingles, each with a size band.

    All sets order their shingles alike: by the level of their slot in
    ``levels``, then by hash.  If two sets have ``common`` shingles in common, the
    first of these is among the first ``size - common + 1`` of both.  A set gives
    that many to its own band and, if it can link to the smallest set of the next
    band, as many as such a link asks for to that one.
    """
    size, own = len(shingles), band_of(len(shingles), percent)
    order = levels[shingles % np.uint64(len(levels))].astype(np.uint64) << np.uint64(56) | shingles >> np.uint64(8)
    order.sort()
    found = [mix(mix(order[: size - -(-percent * size // 100) + 1]) + np.uint64(own))]
    larger = band_start(own + 1, percent)
    if 100 * size >= percent * larger:
        common = -(-percent * (size + larger) // (100 + percent))
        found.append(mix(mix(order[: size - common + 1]) + np.uint64(own + 1)))
    return np.concatenate(found)


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit hash of a whole set; 0 for the empty set."""
    total = mix(np.add.reduce(mix(shingles), keepdims=True) + np.uint64(len(shingles)))
    return int(total.astype(np.int64)[0]) if len(shingles) else 0


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Size and hash of each document's set; then, in slices, how many shingles of
    the task's different sets fall into each slot."""
    hashes, seen = WordHashes(), set()
    counts, waiting, n_waiting = np.zeros(SLOTS, np.int32), [], 0

    def count() -> None:
        if waiting:
            slots, n = np.unique((np.concatenate(waiting) % np.uint64(SLOTS)).astype(np.int32), return_counts=True)
            counts[slots] += n.astype(np.int32)
            waiting.clear()

    for batch in batches:
        sizes, members, bitmaps = [], [], []
        for text in batch.column(2):
            shingles = np.unique(windows(hashes.of(text.as_py()), width))
            sizes.append(len(shingles))
            members.append(set_key(shingles))
            bitmaps.append(None)
            if members[-1] not in seen:
                seen.add(members[-1])
                bitmaps[-1] = _bitmap(shingles, signature_bits(len(shingles))).tobytes() if len(shingles) else None
                waiting.append(shingles)
                n_waiting += len(shingles)
                if n_waiting > PACKED:
                    count()
                    n_waiting = 0
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(members, pa.int64()), pa.array(bitmaps, pa.binary()),
             pa.nulls(len(sizes), pa.int32()), pa.nulls(len(sizes), pa.binary())], names=SET_COLUMNS)
    count()
    for number, part in enumerate(np.split(counts, SLICES) if seen else ()):
        used = np.flatnonzero(part)
        yield pa.RecordBatch.from_arrays([*[pa.nulls(1, pa.int64())] * 4, pa.nulls(1, pa.binary()), pa.array([number], pa.int32()),
                                          pa.array([(used << 32 | part[used]).tobytes()], pa.binary())], names=SET_COLUMNS)


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Levels of each slice: eight for every doubling of its slots' counts.  A slice's rows arrive together."""
    current, total = None, np.zeros(SLOTS // SLICES)

    def levels() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array(
            [np.minimum(8 * np.log2(1 + total), 255).astype(np.uint8).tobytes()], pa.binary())], names=["slice", "levels"])

    for batch in batches:
        for number, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            if number != current:
                if current is not None:
                    yield levels()
                current, total = number, np.zeros(SLOTS // SLICES)
            used = np.frombuffer(counts.as_py(), np.int64)
            total[used >> 32] += used & 0xFFFFFFFF
    if current is not None:
        yield levels()


def _grouped(keys: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys and their distinct members in order, and where each key begins and how many members it has."""
    order = np.lexsort((members, keys))
    keys, members = keys[order], members[order]
    first = np.append(True, (keys[1:] != keys[:-1]) | (members[1:] != members[:-1]))
    keys, members = keys[first], members[first]
    begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys, members, begins, np.diff(np.append(begins, len(keys)))


def _stars(members: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A link from every member to the first of its group."""
    return np.stack([members, np.repeat(members[begins], sizes)])


def _dealt(batches: Iterator[pa.RecordBatch], width: int, percent: int, buckets: int,
           levels: Broadcast[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Hashes of the rarest shingles of the task's different sets, dealt into buckets.

    A row packs one bucket of many documents: the upper 48 bits of each hash
    with the place of its set in ``members``.  If more than ``GROUP`` of these
    documents have a hash, they are linked here and the hash is sent once, named
    in ``whole``, so one that very many documents share reaches its bucket once per row.
    """
    hashes, seen = WordHashes(), set()
    rare: list[np.ndarray] = []
    members: list[int] = []

    def packed() -> pa.RecordBatch:
        every = np.concatenate(rare)
        owner = np.repeat(np.array(members, np.int64), [len(r) for r in rare])
        bucket = (mix(every) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        used, begins = np.unique(bucket[order], return_index=True)
        rows = []
        for b, chosen in zip(used.tolist(), np.split(order, begins[1:])):
            keys, owners = every[chosen] >> np.uint64(16), owner[chosen]
            keys, owners, begins, sizes = _grouped(keys, owners)
            large = np.repeat(sizes > GROUP, sizes)
            links = _stars(owners, begins, sizes)[:, large]
            sent = ~large
            sent[begins] = True
            table, place = np.unique(owners[sent], return_inverse=True)
            rows.append((b, table.tobytes(), (keys[sent] << np.uint64(16) | place.astype(np.uint64)).tobytes(),
                         keys[begins[sizes > GROUP]].tobytes(), links.tobytes()))
        rare.clear()
        members.clear()
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), *[pa.binary()] * 4))],
                                          names=["bucket", "members", "hashes", "whole", "links"])

    waiting = 0
    for batch in batches:
        for text in batch.column(0):
            shingles = np.unique(windows(hashes.of(text.as_py()), width))
            key = set_key(shingles)
            if not len(shingles) or key in seen:
                continue
            seen.add(key)
            members.append(key)
            rare.append(rarest(shingles, levels.value, percent))
            waiting += len(rare[-1])
            if len(members) == 1 << 16 or waiting > PACKED:
                yield packed()
                waiting = 0
    if members:
        yield packed()


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of sets that have such a hash in common.  A bucket's rows arrive together.

    A row is a member ``a`` of ``group``; or, for groups too large to compare, a
    link of ``a`` to ``b``.  Groups with the same members have the same number.
    """
    current, keys, members, whole = None, [], [], []

    def linked(links: np.ndarray) -> pa.RecordBatch:
        links = links[:, links[0] != links[1]]
        return pa.RecordBatch.from_arrays([pa.nulls(links.shape[1], pa.int64()), pa.array(links[0]), pa.array(links[1])], names=["group", "a", "b"])

    def groups() -> Iterator[pa.RecordBatch]:
        if not keys:
            return
        every, owners, begins, sizes = _grouped(np.concatenate(keys), np.concatenate(members))
        large = (sizes > GROUP) | np.isin(every[begins], np.concatenate(whole))
        yield linked(_stars(owners, begins, sizes)[:, np.repeat(large, sizes)])
        group = mix(np.add.reduceat(mix(owners.view(np.uint64)), begins)).astype(np.int64)
        small = np.repeat(~large & (sizes > 1), sizes)
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(group, sizes)[small]), pa.array(owners[small]),
                                          pa.nulls(int(small.sum()), pa.int64())], names=["group", "a", "b"])

    for batch in batches:
        for bucket, table, packed, thinned, links in zip(*(c.to_pylist() for c in batch.columns)):
            if bucket != current:
                yield from groups()
                current, keys, members, whole = bucket, [], [], []
            packed = np.frombuffer(packed, np.uint64)
            keys.append(packed >> np.uint64(16))
            members.append(np.frombuffer(table, np.int64)[(packed & np.uint64(0xFFFF)).astype(np.int64)])
            whole.append(np.frombuffer(thinned, np.uint64))
            if links:
                yield linked(np.frombuffer(links, np.int64).reshape(2, -1))
    yield from groups()


def signature_bits(size: int) -> int:
    """Bits of a bitmap that tells sets of this size apart: a power of 2 of at least ``size``."""
    return min(max(64, 1 << (size - 1).bit_length()), 1 << 16)


def may_link(sizes: np.ndarray, size: int, differing: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets can link to one of ``size`` when so many bits of their bitmaps differ.

    A bit that differs stands for at least one shingle that only one set has,
    which bounds the overlap.
    """
    both = sizes + size
    most = np.minimum((both - differing) // 2, np.minimum(sizes, size))
    return 100 * most >= percent * (both - most)


def candidate_links(sizes: np.ndarray, bitmaps: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets of a group whose bitmaps let them link."""
    words = min(len(b) for b in bitmaps)
    folded = np.stack([np.bitwise_or.reduce(b.reshape(-1, words), axis=0) for b in bitmaps])
    part, found = np.arange(len(sizes)), []
    for i in range(len(sizes) - 1):
        rest = i + 1 + np.flatnonzero(part[i + 1:] != part[i])
        differing = np.bitwise_count(folded[rest] ^ folded[i]).sum(axis=1, dtype=np.int64)
        for j in rest[may_link(sizes[rest], sizes[i], differing, percent)].tolist():
            if part[i] != part[j]:
                found.append((i, j))
                part[part == part[j]] = part[i]
    return found


def _candidates(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """:func:`candidate_links` of every group; its rows arrive together."""
    current, members, sizes, bitmaps = None, [], [], []
    a, b = [], []

    def done() -> None:
        for i, j in candidate_links(np.array(sizes), bitmaps, percent) if len(members) > 1 else ():
            a.append(members[i])
            b.append(members[j])

    for batch in batches:
        for group, member, size, bitmap in zip(*(c.to_pylist() for c in batch.columns)):
            if group != current:
                done()
                current, members, sizes, bitmaps = group, [], [], []
            members.append(member)
            sizes.append(size)
            bitmaps.append(np.frombuffer(bitmap, np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])
        a.clear()
        b.clear()
    done()
    yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _bitmap(shingles: np.ndarray, bits: int) -> np.ndarray:
    flags = np.zeros(bits, np.uint8)
    flags[(shingles >> np.uint64(20)) % np.uint64(bits)] = 1
    return np.packbits(flags).view(np.uint64)


def links_in_tiles(sets: list[np.ndarray], tiles: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Enough links to connect what links inside one tile or between two.

    Pairs that found links connect already are not compared.
    """
    sizes = np.array([len(s) for s in sets])
    bits = max(64, 1 << int(2 * sizes.max() - 1).bit_length())
    bitmaps = np.stack([_bitmap(s, min(bits, 1 << 16)) for s in sets])
    group, found, across = np.arange(len(sets)), [], len(set(tiles.tolist())) > 1
    for i in range(len(sets)):
        rest = np.arange(i + 1, len(sets))
        rest = rest[(group[rest] != group[i]) & ((tiles[rest] != tiles[i]) | (not across))]
        if not len(rest):
            continue
        differing = np.bitwise_count(bitmaps[rest] ^ bitmaps[i]).sum(axis=1, dtype=np.int64)
        for j in rest[may_link(sizes[rest], sizes[i], differing, percent)]:
            if group[i] == group[j]:
                continue
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                found.append((i, int(j)))
                group[group == group[j]] = group[i]
    return found


def _verified(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links of each (cluster, tile, tile); its rows arrive together."""
    hashes, current = WordHashes(), None
    members: list[int] = []
    tiles: list[int] = []
    sets: list[np.ndarray] = []

    def done() -> pa.RecordBatch:
        pairs = links_in_tiles(sets, np.array(tiles), percent) if len(sets) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([members[i] for i, _ in pairs], pa.int64()),
                                           pa.array([members[j] for _, j in pairs], pa.int64())], names=["a", "b"])

    for batch in batches:
        for cluster, low, high, tile, member, text in zip(*(c.to_pylist() for c in batch.columns)):
            if (cluster, low, high) != current:
                if len(sets) > 1:
                    yield done()
                current, members, tiles, sets = (cluster, low, high), [], [], []
            shingles = np.unique(windows(hashes.of(text), width))
            if set_key(shingles) == member:  # else another document with the same id
                members.append(member)
                tiles.append(tile)
                sets.append(shingles)
    if len(sets) > 1:
        yield done()


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text_key`` (hash of the text), ``n_shingles`` and ``component_id`` for every row.

    Words are lower-cased (A-Z) and a document's set holds its distinct runs of
    ``width`` words, or all its words as one run if it has fewer.  Documents
    link when ``100 * common >= percent * union``; ``component_id`` is the
    smallest ``doc_id`` that links lead to, the document's own included, and
    ``is_first`` marks the row that has it.  ``percent`` is from 75 to 99.

    A text that is null or has no word has an empty set, links to nothing and
    is its own component.  Equal texts always link.  Rows that share a
    ``doc_id`` are separate documents.  Other columns are ignored.
    """
    if not 75 <= percent <= 99:
        raise ValueError("near_copies finds similarities from 75 to 99 percent")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.xxhash64(text_col).alias("text_key"))
    with Workspace(docs.sparkSession, "near-copies") as tables:
        read = tables.store(docs.select("doc_id", "text_key", "text").mapInArrow(
            lambda b: _sets(b, width), "doc_id long, text_key long, n_shingles long, member long, bitmap binary, slice int, counts binary"), "sets")
        sets = read.where("slice is null").drop("bitmap", "slice", "counts")
        summed = read.where("slice is not null").select("slice", "counts").repartition("slice").sortWithinPartitions("slice").mapInArrow(
            _summed, "slice int, levels binary").collect()  # ``SLICES`` rows, ``SLOTS`` bytes
        levels = docs.sparkSession.sparkContext.broadcast(
            np.frombuffer(b"".join(row["levels"] for row in sorted(summed)), np.uint8))
        buckets = 1 + (sets.agg(F.sum("n_shingles")).first()[0] or 0) // BUCKET
        agreed = tables.store(docs.select("text").mapInArrow(lambda b: _dealt(b, width, percent, buckets, levels),
                                                             "bucket long, members binary, hashes binary, whole binary, links binary")
                              .repartition("bucket").sortWithinPartitions("bucket")
                              .mapInArrow(_agreeing, "group long, a long, b long"), "agreed")
        bitmaps = read.where("bitmap is not null").groupBy(F.col("member").alias("a")).agg(
            F.first("n_shingles").alias("n_shingles"), F.first("bitmap").alias("bitmap"))
        grouped = agreed.where("group is not null").select("group", "a").distinct().join(bitmaps, "a").select("group", "a", "n_shingles", "bitmap")
        candidates = grouped.repartition("group").sortWithinPartitions("group").mapInArrow(lambda b: _candidates(b, percent), "a long, b long")
        clusters = components(agreed.where("group is null").select("a", "b").union(candidates), tables)

        # One document stands for each set.
        by_member = sets.where("n_shingles > 0").groupBy("member").agg(
            F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"))
        by_size = Window.partitionBy("component").orderBy("n_shingles", "node")
        placed = tables.store(
            clusters.join(by_member, F.col("node") == F.col("member"))
            .withColumn("tile", F.floor((F.row_number().over(by_size) - 1) / TILE))
            .select("component", "tile", "member", "doc_id", "n_shingles"), "placed")
        span = placed.groupBy("component", "tile").agg(F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"))
        low, high = span.alias("low"), span.alias("high")
        pairs = low.join(high, (F.col("low.component") == F.col("high.component")) & (F.col("low.tile") <= F.col("high.tile"))
                         & (100 * F.col("low.most") >= percent * F.col("high.least"))).select(
            F.col("low.component").alias("component"), F.col("low.tile").alias("low"), F.col("high.tile").alias("high"))
        in_pairs = pairs.withColumn("tile", F.explode(F.array_distinct(F.array("low", "high"))))
        if placed.count() <= SENT_IDS:
            docs = docs.join(F.broadcast(placed.select("doc_id").distinct()), "doc_id", "left_semi")
        texts = placed.join(docs, "doc_id").select("component", "tile", "member", "text")
        compared = (texts.join(in_pairs, ["component", "tile"])
                    .select("component", "low", "high", "tile", "member", "text")
                    .repartition("component", "low", "high").sortWithinPartitions("component", "low", "high"))
        links = compared.mapInArrow(lambda b: _verified(b, width, percent), "a long, b long")
        linked = components(links, tables)

        classes = sets.join(linked, F.col("member") == F.col("node"), "left").withColumn(
            "class", F.coalesce("component", "member"))
        row = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key")
        first = classes.where("n_shingles > 0").groupBy("class").agg(F.min(row).alias("first"))
        result = classes.join(first, "class", "left").withColumn(
            "first", F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(row))
        return tables.keep(result.select(
            "doc_id", "text_key", "n_shingles", F.col("first.doc_id").alias("component_id"),
            (F.col("first") == row).alias("is_first")), "classes")


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each class: the one with the smallest id.

    Of rows that repeat both id and text one stays.  Documents without a word
    are in no class and stay.
    """
    classes = near_copies(docs, id_col=id_col, text_col=text_col, **options)
    kept = classes.where("is_first").select(F.col("doc_id").alias("_near_copy_id"), F.col("text_key").alias("_near_copy_text")).distinct()
    keyed = docs.withColumns({"_near_copy_id": F.col(id_col).cast("long"), "_near_copy_text": F.xxhash64(text_col)})
    return keyed.join(kept, keyed["_near_copy_id"].eqNullSafe(kept["_near_copy_id"]) & (keyed["_near_copy_text"] == kept["_near_copy_text"]),
                      "left_semi").dropDuplicates(["_near_copy_id", "_near_copy_text"]).drop("_near_copy_id", "_near_copy_text")
