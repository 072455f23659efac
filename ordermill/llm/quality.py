"""Reject documents whose text statistics are outliers for their language and source.

Text statistics come from one pass over the texts.  For every (language,
source) group a minimum-covariance-determinant estimate gives a centre and a
covariance that outliers can't pull away, and a document is rejected when its
Mahalanobis distance from the centre is too large.  Everything is built-in
DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.text import SPACE, WORD, word_count
from ordermill.llm.workspace import Workspace

#: Transformed statistics that are compared.
FEATURES = ("word_length", "symbols", "dup_lines", "repeats")
#: Standard deviation added to each, so that the covariance of a group in which
#: a statistic is constant can be inverted.
FLOOR = 0.01
#: Share of a group's documents that the estimate is fitted to.
CORE_SHARE = 0.75
#: The core varies less than all documents do.  For normal data in four
#: dimensions its covariance is too small by this factor: the core's share over
#: the share that six degrees of freedom have below the same squared distance.
CONSISTENCY = 1.486
#: Squared distance above which a document is rejected: the 0.9999 quantile of
#: the chi-squared distribution with as many degrees of freedom as features.
MAX_DISTANCE_2 = 23.5
#: Concentration steps; each lowers the determinant, and few are needed.
STEPS = 3


def repeated_words(words: str) -> tuple[dict[str, Column], ...]:
    """Column layers that count the words in 3-word windows found twice or more.

    The windows' hashes are sorted with the window's position in the low bits,
    so that equal windows become neighbours; the positions of those are sorted
    again, and each adds the words that the next one doesn't cover.  Each layer
    reads the one before, so that no layer computes another's arrays again.
    """
    w, s, bits = F.col(words), F.col("_sorted"), F.col("_bits")
    window = lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))
    place = lambda x: F.call_function("shiftright", x, bits)
    return (
        {"_bits": F.length(F.bin(F.size(w)))},
        {"_sorted": F.sort_array(F.slice(F.transform(w, lambda x, i: F.call_function(
            "shiftleft", window(x, i), bits).bitwiseOR(i.cast("long"))), F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))))},
        {"_again": F.filter(s, lambda x, i: (place(x) == place(F.get(s, i - 1))) | (place(x) == place(F.get(s, i + 1))))},
        {"_starts": F.sort_array(F.transform("_again", lambda x: x.bitwiseAND(
            F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1)))},
        {"n_repeat_words": F.aggregate(
            F.transform("_starts", lambda x, i: F.least(
                F.lit(3).cast("long"), F.coalesce(F.get(F.col("_starts"), i + 1) - x, F.lit(3).cast("long")))),
            F.lit(0).cast("long"), lambda a, b: a + b)},
    )


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    A null text counts as an empty one: all statistics are 0.  The text
    column is dropped.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    out = docs.withColumns({
        "_words": F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
        "_lines": lines,
        "n_words": word_count(text),
        "word_chars": (F.length(text) - F.regexp_count(text, F.lit(SPACE))).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
    }).drop(text_col)
    out = out.withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
    for layer in repeated_words("_words"):
        out = out.withColumns(layer)
    return out.drop("_words", "_lines", "_bits", "_sorted", "_again", "_starts")


def features(stats: DataFrame) -> DataFrame:
    """Add the transformed statistics; 0 for a document without words."""
    per_word = lambda c: F.coalesce(F.try_divide(F.col(c), F.col("n_words")), F.lit(0.0))
    return stats.withColumns({
        "word_length": F.log1p(per_word("word_chars")),
        "symbols": F.log1p(per_word("n_symbols")),
        "dup_lines": F.log1p(10 * per_word("n_dup_lines")),
        "repeats": per_word("n_repeat_words"),
    })


def _estimate(rows: DataFrame) -> DataFrame:
    """Centre and Cholesky factor of the covariance for every group of ``rows``."""
    names = FEATURES
    # Few documents understate the covariance; with no more than one over the number of statistics it is unknown.
    scale = CONSISTENCY * F.when(F.count("*") > len(names) + 1, F.count("*") / (F.count("*") - len(names) - 1))
    out = rows.groupBy("_lang", "_source").agg(
        *[F.avg(n).alias(f"m_{n}") for n in names],
        *[(scale * F.covar_pop(a, b)).alias(f"c_{i}{j}") for i, a in enumerate(names) for j, b in enumerate(names) if j <= i])
    for i, a in enumerate(names):  # L such that L L' is the covariance
        for j, _ in enumerate(names[: i + 1]):
            known = reduce(lambda x, y: x + y, [F.col(f"l_{i}{k}") * F.col(f"l_{j}{k}") for k in range(j)], F.lit(0.0))
            rest = F.col(f"c_{i}{j}") - known
            out = out.withColumn(f"l_{i}{j}", F.sqrt(F.greatest(rest, F.lit(0.0)) + FLOOR ** 2) if i == j
                                 else rest / F.col(f"l_{j}{j}"))
    return out.drop(*[f"c_{i}{j}" for i in range(len(names)) for j in range(i + 1)])


def _distance_2() -> Column:
    """Squared Mahalanobis distance, by forward substitution with the Cholesky factor."""
    solved: list[Column] = []
    for i, n in enumerate(FEATURES):
        known = reduce(lambda x, y: x + y, [F.col(f"l_{i}{k}") * z for k, z in enumerate(solved)], F.lit(0.0))
        solved.append((F.col(n) - F.col(f"m_{n}") - known) / F.col(f"l_{i}{i}"))
    return reduce(lambda x, y: x + y, [z * z for z in solved])


def robust_outliers(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50,
                    max_distance_2: float = MAX_DISTANCE_2, text_col: str = "text",
                    lang_col: str = "lang", source_col: str = "source",
                    keep_cols: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document: ``keep_cols``, its statistics and whether it is kept.

    ``base_failed`` is true with fewer than ``min_words`` words or with over
    ``max_repeat_percent`` percent repeated words.  The other documents of a
    (language, source) group give its robust estimate and are ``kept`` when
    their squared distance, returned as ``distance_2``, is at most
    ``max_distance_2``.

    Null languages and null sources form groups of their own.  A null text is
    an empty one and fails the base rule.  A group of equal documents keeps
    them all, and so does one with too few documents for an estimate; their
    ``distance_2`` is null then.  Repeated rows are judged alike.
    """
    slim = docs.select(*[F.col(c) for c in keep_cols], F.col(lang_col).alias("_lang"),
                       F.col(source_col).alias("_source"), F.col(text_col).alias("_text"))
    stats = text_statistics(slim, "_text")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    group = ["_lang", "_source"]
    with Workspace(docs.sparkSession, "outliers") as tables:
        stats = tables.store(features(stats.withColumn("base_failed", failed)), "statistics")

        def measured(estimate: DataFrame) -> DataFrame:
            e = estimate.withColumnsRenamed({c: f"e{c}" for c in group})
            return stats.join(e, F.col("_lang").eqNullSafe(F.col("e_lang")) & F.col("_source").eqNullSafe(F.col("e_source")),
                              "left").drop("e_lang", "e_source").withColumn("distance_2", _distance_2())

        # The start: documents near the group's medians, measured by the quartiles' distance.
        sound = stats.where(~F.col("base_failed"))
        quartile = lambda n, q: F.percentile_approx(n, q, 1000)
        estimate = sound.groupBy(*group).agg(
            *[quartile(n, 0.5).alias(f"m_{n}") for n in FEATURES],
            *[(quartile(n, 0.75) - quartile(n, 0.25) + FLOOR if i == j else F.lit(0.0)).alias(f"l_{i}{j}")
              for i, n in enumerate(FEATURES) for j in range(i + 1)])
        for step in range(STEPS):
            near = measured(estimate).where(~F.col("base_failed"))
            near = tables.store(near.select(*group, *FEATURES, "distance_2"), f"distances-{step}")
            limits = near.groupBy(F.col("_lang").alias("e_lang"), F.col("_source").alias("e_source")).agg(
                F.percentile_approx("distance_2", CORE_SHARE, 1000).alias("_limit"))
            core = near.join(limits, F.col("_lang").eqNullSafe(F.col("e_lang")) & F.col("_source").eqNullSafe(F.col("e_source"))
                             & (F.col("distance_2") <= F.col("_limit")))
            estimate = tables.store(_estimate(core), f"estimate-{step}")
        verdict = ~F.col("base_failed") & F.coalesce(F.col("distance_2") <= max_distance_2, F.lit(True))
        return tables.keep(measured(estimate).select(
            *keep_cols, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "base_failed", verdict.alias("kept"), "distance_2"), "verdicts")
