"""Language identification that allows for texts in several languages.

Each language has a distribution over hashed 3-character windows, learned from
labelled documents.  A document is a mixture: expectation-maximisation finds
the share of each language from the windows' likelihoods, and a further
language is accepted only if it raises the likelihood by more than a penalty.
One more component with a flat distribution takes what no language explains.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a model is fitted to, about; all if there are fewer.
TRAINING_DOCUMENTS = 20_000
#: Hashed windows that a model tells apart.
BUCKETS = 1 << 16
#: Likelihood of any window in the component for other languages.  The windows of
#: a text are likelier than this on average in its own language, and less likely
#: in others, also in those with the same letters.
OTHER = 2.0 ** -12
#: Likelihoods relative to the likeliest language are kept as powers of two
#: down to this one.  Windows with equal relative likelihoods form one class.
LEAST_POWER = -12
#: Gain in log-likelihood, for each doubling of the text's length, that a
#: further language must bring.  Neighbouring windows overlap, so this is
#: well above what independent ones would need.
PENALTY = 8.0
#: Numbers of languages tried for every document, and steps for their shares.
#: More languages are tried as long as each raises the penalised likelihood.
TRIED_LANGUAGES = 4
STEPS = 12
#: Documents whose shares are found together.
BLOCK = 256

UNDETERMINED = "und"


def _letters() -> np.ndarray:
    """For every code point its lower-case letter's code, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        if (c := chr(code)).isalpha():
            table[code] = ord(c.lower()[0])
    return table


_TABLE: list[np.ndarray] = []


def buckets(text: str | None) -> np.ndarray:
    """The bucket of each 3-character window around a letter; anything but a letter counts as a gap."""
    if not _TABLE:
        _TABLE.append(_letters())
    codes = _TABLE[0][np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)]
    codes = np.concatenate(([0], codes, [0])).astype(np.uint32)
    hashed = codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77) ^ codes[2:] * np.uint32(0xC2B2AE3D)
    hashed = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return (hashed >> np.uint32(16))[codes[1:-1] > 0]


def _moved_to_front(order: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each row of ``order`` with its entry of ``first`` before the others."""
    rest = order[order != first[:, None]].reshape(len(order), -1)
    return np.concatenate((first[:, None], rest), axis=1)


@dataclass
class LanguageModel:
    """``classes`` maps a bucket to a row of ``likelihoods`` (class, language).

    With ``other`` the last of ``languages`` is ``UNDETERMINED``, for all that were not learned.
    """

    languages: list[str]
    classes: np.ndarray
    likelihoods: np.ndarray
    other: bool = True

    def shares(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Share of each language in each text, and the number of letters."""
        k = len(self.likelihoods)
        counts = np.stack([np.bincount(self.classes[buckets(t)], minlength=k) for t in texts]).astype(np.float64)
        letters = counts.sum(axis=1)
        counts /= np.maximum(letters, 1)[:, None]
        single = counts @ np.log(self.likelihoods)
        penalty = PENALTY * np.log2(letters + 2) / np.maximum(letters, 1)
        best = np.full(len(texts), -np.inf)
        chosen = np.zeros((len(texts), len(self.languages)))
        everyone = self._fit(counts, np.ones_like(chosen) / len(self.languages))
        order = np.argsort(-everyone, axis=1, kind="stable")
        if self.other:
            single[:, -1] -= penalty  # a short text is no evidence of another language
        order = _moved_to_front(order, np.argmax(single, axis=1))
        going = np.ones(len(texts), bool)
        for n in range(1, len(self.languages) + 1):
            if n > TRIED_LANGUAGES and not going.any():
                break
            start = np.zeros_like(chosen)
            np.put_along_axis(start, order[:, :n], 1.0, axis=1)
            start /= start.sum(axis=1, keepdims=True)
            found = self._fit(counts, start) if n > 1 else start
            fit = (counts * np.log(found @ self.likelihoods.T)).sum(axis=1) - penalty * (n - 1 + (self.other & (found[:, -1] > 0.5)))
            better = (fit > best) & (going | (n <= TRIED_LANGUAGES))
            going = better
            chosen[better], best[better] = found[better], fit[better]
        return chosen, letters

    def _fit(self, counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
        for _ in range(STEPS):
            shares = shares * ((counts / (shares @ self.likelihoods.T)) @ self.likelihoods)
            shares /= np.maximum(shares.sum(axis=1, keepdims=True), 1e-300)
        return shares

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language with the largest share, and that share."""
        names, scores = [], []
        for i in range(0, len(texts), BLOCK):
            shares, letters = self.shares(texts[i: i + BLOCK])
            best = shares.argmax(axis=1)
            known = (letters > 0) & (best < len(self.languages) - self.other)
            names += [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
            scores += [min(1.0, float(s[b])) if k else 0.0 for s, b, k in zip(shares, best, known)]
        return names, scores


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of a task's documents per language and bucket."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
            total += np.bincount(buckets(text.as_py()), minlength=BUCKETS)
    for lang, total in totals.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int64()), pa.array(total[used])],
                                         names=["lang", "bucket", "n"])


def train(labelled: DataFrame, most: int = TRAINING_DOCUMENTS, lang_col: str = "lang", text_col: str = "text",
          other: bool = True) -> LanguageModel:
    """A model of the languages in ``lang_col``; rows without a language or text are left out.

    With ``other`` it also recognises texts in none of them; without, it names
    the likeliest of them for every text that has a letter.

    About ``most`` documents are used if there are more, chosen by a hash of the whole
    row.  Each language has an equal part of them, so that rare ones are learned.
    Only counts per language and bucket reach the driver: at most ``BUCKETS``
    for each language.  Without any labelled row the model knows no language
    and finds every text undetermined.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(F.col(lang_col).cast("string")).count().collect()}
    chosen = rows
    if sum(sizes.values()) > most:
        shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, most / len(sizes) / n)])
        chosen = rows.where(F.xxhash64(*rows.columns) / F.lit(2.0 ** 64) + 0.5 <= shares[F.col(lang_col).cast("string")])
    counts = (chosen.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
              .mapInArrow(_counted, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    if not languages:
        return LanguageModel([UNDETERMINED], np.zeros(BUCKETS, np.int32), np.ones((1, 1)))
    seen = np.zeros((BUCKETS, len(languages)))
    seen[counts["bucket"], counts["lang"].map(languages.index)] = counts["n"]
    chance = (seen + 0.5) / (seen.sum(axis=0) + 0.5 * BUCKETS)
    chance[seen.sum(axis=1) == 0] = chance.min()
    if other:
        chance = np.column_stack((chance, np.full(BUCKETS, OTHER)))
        languages.append(UNDETERMINED)
    powers = np.clip(np.rint(np.log2(chance / chance.max(axis=1, keepdims=True))), LEAST_POWER, 0)
    profiles, classes = np.unique(powers, axis=0, return_inverse=True)
    return LanguageModel(languages, classes.ravel().astype(np.int32), 2.0 ** profiles, other)


def predicted_language(model: LanguageModel, text: Column) -> Column:
    """``struct(lang, score)`` for each text: the language with the largest share, and that share.

    A text that is null or has no letter is ``und`` with score 0, and so is one
    mostly in other languages if the model recognises these.
    """
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = model.predict(texts.tolist())
        return pd.DataFrame({"lang": names, "score": scores})

    return F.pandas_udf(predict, "lang string, score double")(text)


def in_known_language(docs: DataFrame, least_share: float = 1 / 3, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """``docs`` that are mostly in one of their labelled languages.

    Texts without a letter go, and so do those that are mostly in other
    languages or in which no language reaches ``least_share``.  A missing language is filled in; others stay as labelled.
    """
    predicted = predicted_language(train(docs, lang_col=lang_col, text_col=text_col), F.col(text_col))
    # The filter isn't moved below a generator, where it would predict every language a second time.
    found = docs.select("*", F.explode(F.array(predicted)).alias("_language_found"))
    kept = found.where((F.col("_language_found.lang") != UNDETERMINED) & (F.col("_language_found.score") >= least_share))
    return kept.select(*[F.coalesce(F.col(c), F.col("_language_found.lang")).alias(c) if c == lang_col else F.col(c) for c in docs.columns])
