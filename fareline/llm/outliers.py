"""Quality rules: fixed limits, then robust multivariate outliers.

Every text is measured once.  Five of its statistics, as transformed shares,
form a vector.  Per language and source a minimum-covariance-determinant
estimate gives the centre and spread of the bulk of the vectors, and a text
whose Mahalanobis distance from it is too large is rejected.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.tables import for_python, stored

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\r\x0b\x0c"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]
FEATURES = ["x0", "x1", "x2", "x3", "x4"]
D = len(FEATURES)
# Least standard deviation of each feature: smaller differences say nothing
# about quality (a repeated heading, a name that occurs twice), and many shares
# are zero in most texts, which would leave no spread at all.
FLOORS = np.array([0.05, 0.05, 0.4, 0.2, 0.05])
# Median of the chi-squared distribution with five degrees of freedom.
CHI2_MEDIAN = 4.3515


def text_counts(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of one text; words lie between ASCII white space."""
    if not text:
        return (0,) * len(COUNTS)
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    lines = [x for x in text.split("\n") if x.strip(BLANKS)]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        found, end = Counter(windows), 0
        for i, w in enumerate(windows):
            if found[w] > 1:
                repeated += i + 3 - max(i, end)
                end = i + 3
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, len(lines), len(raw) - len(raw.translate(None, CAPITALS)))


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the ``COUNTS`` of every row."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = pd.DataFrame([text_counts(t) for t in batch.pop("text")], columns=COUNTS, dtype="int64")
            yield pd.concat([batch.reset_index(drop=True), counts], axis=1)

    rows = for_python(docs, F.col("doc_id").cast("long").alias("doc_id"), "lang", "source", "text")
    return rows.mapInPandas(run, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS))


def _share(part: str, whole: str) -> Column:
    """Angle of a share, whose noise does not depend on the share itself."""
    return F.asin(F.sqrt(F.least(F.lit(1.0), F.col(part) / F.greatest(F.col(whole), F.lit(1)))))


def _distance() -> Column:
    """Squared Mahalanobis distance of the features from ``mean`` by ``precision``."""
    away = [F.col(x) - F.col("mean")[i] for i, x in enumerate(FEATURES)]
    return sum((away[i] * away[j] * F.col("precision")[i * D + j] * (1 if i == j else 2)
                for i in range(D) for j in range(i, D)), F.lit(0.0))


def robust_estimates(vectors: DataFrame, core: float = 0.75, tolerance: float = 0.01, max_steps: int = 12) -> DataFrame:
    """``(part, mean, precision)`` per ``part`` of ``vectors``: concentration
    steps from the coordinate-wise medians.

    Each step keeps the ``core`` share of rows nearest to the last estimate and
    takes their mean and covariance, which never raises its determinant; steps
    end when no part's log determinant moves by ``tolerance``.  All rows count
    in every step, as partly aggregated sums."""
    def start(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            q = np.array([np.stack(batch[x]) for x in FEATURES]).reshape(D, -1, 3)
            spread = np.maximum((q[:, :, 2] - q[:, :, 0]).T / 1.349, FLOORS)
            yield pd.DataFrame({"part": batch["part"], "mean": list(q[:, :, 1].T),
                                "precision": [np.diag(s ** -2.0).ravel() for s in spread],
                                "size": 2 * np.log(spread).sum(axis=1)})

    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            mean = np.stack([batch[x] for x in FEATURES], axis=1)
            cov = np.stack([batch[f"c{min(i, j)}{max(i, j)}"] for i in range(D) for j in range(D)], axis=1)
            cov = cov.reshape(-1, D, D) - mean[:, :, None] * mean[:, None, :] + np.diag(FLOORS ** 2)
            yield pd.DataFrame({"part": batch["part"], "mean": list(mean),
                                "precision": list(np.linalg.inv(cov).reshape(-1, D * D)),
                                "size": np.linalg.slogdet(cov)[1]})

    shape = "part string, mean array<double>, precision array<double>, size double"
    middle = vectors.groupBy("part").agg(*[F.percentile_approx(x, [0.25, 0.5, 0.75]).alias(x) for x in FEATURES])
    now = stored(middle.mapInPandas(start, shape))
    for _ in range(max_steps):
        far = vectors.join(now.drop("size"), "part").withColumn("d2", _distance())
        # Stored, it is known to be small, so the join leaves the vectors where they are.
        cuts = stored(far.groupBy("part").agg(F.percentile_approx("d2", core).alias("cut")))
        sums = (far.join(cuts, "part").where("d2 <= cut").groupBy("part")
                .agg(*[F.avg(x).alias(x) for x in FEATURES],
                     *[F.avg(F.col(FEATURES[i]) * F.col(FEATURES[j])).alias(f"c{i}{j}") for i in range(D) for j in range(i, D)]))
        last, now = now, stored(sums.mapInPandas(step, shape))
        moved = now.join(last.select("part", F.col("size").alias("old")), "part")
        if (moved.agg(F.max(F.abs(F.col("size") - F.col("old")))).first()[0] or 0.0) < tolerance:
            break
    # The core is tighter than the whole: scale distances so that their median is the expected one.
    far = vectors.join(now, "part").withColumn("d2", _distance())
    scale = far.groupBy("part").agg(F.greatest(F.percentile_approx("d2", 0.5), F.lit(CHI2_MEDIAN / 4)).alias("middle"))
    return stored(now.join(scale, "part").select(
        "part", "mean", F.transform("precision", lambda p: p * CHI2_MEDIAN / F.col("middle")).alias("precision")))


def quality_rules(docs: DataFrame, min_words: int = 50, max_repeat_pct: int = 50,
                  cutoff: float = 90.0, min_part: int = 30) -> DataFrame:
    """One row per row of ``docs``: its counts, ``base_failed``, ``distance``
    (squared, robust) and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_pct`` percent of the words in repeated three-word windows.
    The others are kept unless ``distance`` exceeds ``cutoff``.  A language and
    source with fewer than ``min_part`` such texts, too few for a spread in five
    dimensions, is judged by the estimate from all texts of the language, and a
    language with fewer by that from the whole table, however small.  A null
    language or source is a value of its own.  Null and empty texts have no
    words and fail; the distance is null where every text of the language and
    source fails.
    Repeated rows each return a row, an empty table returns none, and other
    columns of ``docs`` are ignored."""
    rows = stored(measured(docs).withColumn("base_failed", F.expr(
        f"n_words < {min_words} or 100 * n_repeat_words > {max_repeat_pct} * n_words"))
        .withColumn("x0", F.log(F.greatest(F.col("word_chars"), F.lit(1)) / F.greatest(F.col("n_words"), F.lit(1))))
        .withColumn("x1", _share("n_symbols", "word_chars"))
        .withColumn("x2", _share("n_dup_lines", "n_lines"))
        .withColumn("x3", _share("n_repeat_words", "n_words"))
        .withColumn("x4", _share("n_capitals", "word_chars")))
    parts = stored(rows.where("not base_failed").groupBy("lang", "source").agg(F.count("*").alias("n")))
    by_lang = parts.groupBy("lang").agg(F.sum("n").alias("n_lang"))
    own, wider = F.concat(F.lit("source "), F.to_json(F.struct("l", "s"))), F.concat(F.lit("language "), F.to_json(F.struct("l")))
    named = stored(parts.join(by_lang, parts["lang"].eqNullSafe(by_lang["lang"])).drop(by_lang["lang"])
                   .withColumnsRenamed({"lang": "l", "source": "s"})
                   .select("l", "s", F.when(F.col("n") >= min_part, own).when(F.col("n_lang") >= min_part, wider)
                           .otherwise("all").alias("part")))
    same = F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s"))
    # A text counts in every estimate that covers it and that some text is judged by.
    covered = stored(named.select("l", "s", F.explode(F.array(own, wider, F.lit("all"))).alias("part"))
                     .join(named.select("part").distinct(), "part", "left_semi"))
    # Texts that fail the fixed limits are no part of the bulk that is estimated.
    estimates = robust_estimates(rows.where("not base_failed").join(covered, same).select("part", *FEATURES))
    judged = rows.join(named, same, "left").join(estimates, "part", "left").withColumn("distance", _distance())
    return judged.select("doc_id", *COUNTS[:5], "base_failed",
                         F.expr(f"not base_failed and coalesce(distance <= {cutoff}, true)").alias("kept"),
                         "distance", "n_lines", "n_capitals")
