"""Fill-in-the-middle samples: texts cut in three and put in another order.

Cuts fall between characters, but Spark and Arrow hold texts as UTF-8.  The
bytes of a whole batch are therefore read as 64-bit words, eight at a time.
Arithmetic marks the last byte of every character, a bit count per word and a
running sum tell how many characters end before each word, and a binary search
with a count inside the word it finds gives the byte at which a cut falls.  The
texts themselves stay in Spark; only byte positions come back from Python.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_LOW = np.uint64(0x0101010101010101)
_HIGH = np.uint64(0x8080808080808080)
_ONE, _SEVEN, _EIGHT = np.uint64(1), np.uint64(7), np.uint64(8)


class Characters:
    """Where characters end in UTF-8 bytes that begin and end between characters."""

    def __init__(self, utf8: np.ndarray):
        words = np.zeros(len(utf8) // 8 + 2, "<u8")
        words.view(np.uint8)[:len(utf8)] = utf8
        # A byte 10xxxxxx continues a character; every other byte begins one,
        # so the byte before it ends one.
        begins = ~(words & ~(words << _ONE)) & _HIGH
        self.ends = begins >> _EIGHT
        self.ends[:-1] |= begins[1:] << np.uint64(56)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.ends), dtype=np.int64)])

    def count(self, at: np.ndarray) -> np.ndarray:
        """Characters that end before the byte positions ``at``."""
        word, inside = at >> 3, (at & 7).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.ends[word] & ((_ONE << (inside * _EIGHT)) - _ONE))

    def position(self, n: np.ndarray) -> np.ndarray:
        """The byte position behind the first ``n`` characters."""
        word = np.searchsorted(self.before, n, side="left") - 1
        rank = (n - self.before[word]).astype(np.uint64)  # 1 to 8, but for n = 0
        # Byte k of the product counts the marks in bytes 0 to k.  Those with
        # fewer than ``rank`` lie before the byte looked for.
        marks = (self.ends[word] >> _SEVEN) * _LOW
        earlier = np.bitwise_count((((rank * _LOW) | _HIGH) - marks - _LOW) & _HIGH)
        return np.where(n > 0, 8 * word + earlier + 1, 0)


def _cut(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """Characters of each text, and the two cuts in characters and in bytes."""
    text = text.cast(pa.large_string())
    _, offsets, data = text.buffers()
    offsets = np.frombuffer(offsets, np.int64)[text.offset: text.offset + len(text) + 1] if len(text) else np.zeros(1, np.int64)
    base = offsets[0]
    utf8 = np.frombuffer(data, np.uint8)[base: offsets[-1]] if data else np.empty(0, np.uint8)
    characters, start, end = Characters(utf8), offsets[:-1] - base, offsets[1:] - base
    skipped = characters.count(start)
    n = characters.count(end) - skipped
    draws = [draw.to_numpy(zero_copy_only=False) % (n + 1) for draw in (first, second)]
    low, high = np.minimum(*draws), np.maximum(*draws)
    at = [characters.position(skipped + cut) - start for cut in (low, high)]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (n, low, high, *at)],
                                      names=["n", "low", "high", "low_byte", "high_byte"])


def _draws(key: Column) -> list[Column]:
    """Four unsigned 32-bit numbers that depend on the key alone."""
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(docs: DataFrame, plain_percent: int = 10, suffix_first_percent: int = 20,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every row.

    A text of ``n`` characters is cut at two places drawn from its id.  ``form``
    is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) for
    ``suffix_first_percent`` of the texts that are cut, or ``plain``: the
    text as it was.  Plain are ``plain_percent`` of all texts, empty ones, and
    texts that contain a marker, which could not be read back.

    A null text counts as empty and a null id as an id without digits.  Rows
    with the same id and text give the same row.  Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    cut = F.arrow_udf(_cut, "n long, low long, high long, low_byte long, high_byte long")
    h1, h2, h3, h4 = _draws(F.col(id_col))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), h3.alias("h3"), h4.alias("h4"), cut(text, h1, h2).alias("cut"))
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    form = (F.when((F.col("text") == "") | marked | (F.col("h3") % 100 >= 100 - plain_percent), "plain")
            .when(F.col("h4") % 100 < suffix_first_percent, "spm").otherwise("psm"))
    utf8, low, high = F.col("text").cast("binary"), F.col("cut.low_byte").cast("int"), F.col("cut.high_byte").cast("int")
    prefix, middle, suffix = (part.cast("string") for part in (
        F.substring(utf8, F.lit(1), low), F.substring(utf8, low + 1, high - low), F.substring(utf8, high + 1, F.octet_length("text"))))
    is_cut = F.col("form") != "plain"
    return rows.withColumn("form", form).select(
        "doc_id", F.col("cut.n").alias("n"), "form",
        F.when(is_cut, F.col("cut.low")).alias("prefix_chars"),
        F.when(is_cut, F.col("cut.high") - F.col("cut.low")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.col("text")).alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that an output of :func:`fill_in_middle` was made from."""
    part = F.split(output, "<[PSM]>")  # a text that was cut holds no marker of its own
    prefix, suffix = (F.when(form == "psm", part[a]).otherwise(part[b]) for a, b in ((1, 2), (2, 1)))
    return F.when(form == "plain", output).otherwise(F.concat(prefix, part[3], suffix))
