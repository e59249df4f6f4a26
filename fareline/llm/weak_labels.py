"""Quality classifier trained without labels.

Simple labellers each vote good, bad or nothing on every text.  Expectation
maximisation over the counts of vote patterns estimates how accurate each
labeller is and, from that, how likely each pattern belongs to a good text.
These posterior labels train a linear scorer on hashed words and word shapes,
which then judges every text, also where the labellers abstain or disagree.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.tables import for_python, worker_memory

SYMBOLS = "#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
ENDS = (".", "!", "?", ":", ";", '"', ")")
LABELLERS = 7
BUCKETS = 1 << 15
CACHED_WORDS = 1 << 18
SHAPES = str.maketrans({**{c: "A" for c in map(chr, range(65, 91))}, **{c: "a" for c in map(chr, range(97, 123))},
                        **{c: "0" for c in "0123456789"}})


def votes(text: str | None) -> list[int]:
    """One vote per labeller: 1 good, -1 bad, 0 none.  A text without words gets none."""
    words = text.split() if text else []
    if not words:
        return [0] * LABELLERS
    n, size = len(words), len(text)

    def vote(value: float, good: float, bad: float) -> int:
        return 1 if value <= good else -1 if value >= bad else 0

    lines = [x for x in text.split("\n") if x.strip()]
    raw = text.encode("utf-8", "replace")
    same = sum(map(str.__eq__, words, words[1:]))
    return [
        vote(sum(map(text.count, SYMBOLS)) / size, 0.005, 0.03),                      # symbols among the text
        vote((len(raw) - len(raw.translate(None, CAPITALS))) / size, 0.08, 0.3),      # capitals
        vote(same / n, 0.03, 0.2),                                                    # a word after itself
        vote(sum(len(w) < 2 and not w.isalnum() for w in words) / n, 0.01, 0.1),      # marks standing alone
        vote(1 - sum(x.rstrip().endswith(ENDS) for x in lines) / len(lines), 0.3, 0.7),  # lines without an end mark
        vote((text.count("!") + text.count("?")) / n, 0.05, 0.3),                     # shouting
        vote(abs(sum(map(len, words)) / n - 5.5), 2.5, 5.0),                          # unusual mean word length
    ]


def pattern_of(text: str | None) -> str:
    """The votes on a text as one string of ``-``, ``0`` and ``+``."""
    return "".join("-0+"[v + 1] for v in votes(text))


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, tolerance: float = 1e-6) -> tuple[np.ndarray, np.ndarray]:
    """``(accuracies, posteriors)`` of a two-class model in which labellers vote
    independently given the class.

    ``patterns`` are distinct vote rows and ``counts`` how many texts have them.
    ``accuracies[c, k, v]`` is the chance that labeller ``k`` votes ``v - 1`` on
    class ``c`` (0 bad, 1 good); ``posteriors`` is each pattern's chance of good.
    It starts from texts without a bad vote as the good ones, since a text can
    be bad in one way only, and repeats until the posteriors stay put."""
    hits = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(float)
    good = np.where((patterns < 0).any(axis=1), 0.05, 0.95)
    while True:
        weights = np.stack([1 - good, good]) * counts
        chance = np.einsum("cp,pkv->ckv", weights, hits) + 0.1
        chance /= chance.sum(axis=2, keepdims=True)
        prior = (weights.sum(axis=1) + 1) / (counts.sum() + 2)
        logs = np.log(prior)[:, None] + np.einsum("pkv,ckv->cp", hits, np.log(chance))
        last, good = good, 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))
        if np.abs(good - last).max(initial=0) < tolerance:
            return chance, good


def buckets(text: str | None) -> np.ndarray:
    """Hashed features of a text: each word, its shape (``Of%%%`` is ``Aa%``),
    and a mark for each word that repeats the one before."""
    known = worker_memory("classifier")
    if len(known) > CACHED_WORDS:
        known.clear()
    words, out, before = text.split() if text else [], [], None
    for w in words:
        pair = known.get(w)
        if pair is None:
            shape = "".join(k for k, _ in groupby(w.translate(SHAPES)) if k < "\x80")
            pair = known[w] = (crc32(w.lower().encode()) % BUCKETS, crc32(b"\0" + shape.encode()) % BUCKETS)
        out += pair
        if w == before:
            out.append(0)
        before = w
    return np.array(out, dtype=np.int64)


def train_scorer(found: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, steps: int = 300, rate: float = 1.0) -> np.ndarray:
    """Weights of a logistic scorer, the last one its constant: the features of each
    text and their counts against posterior labels, by full-batch adaptive steps."""
    row = np.repeat(np.arange(len(found)), [len(x) for x, _ in found])
    bucket, column = (np.concatenate([*x, np.empty(0, np.int64)]).astype(np.int64) for x in (zip(*found) if found else ((), ())))
    value = column / np.maximum(1, np.bincount(row, column, len(found)))[row]
    weights, past = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-8)
    for _ in range(steps):
        score = np.bincount(row, value * weights[bucket], len(found)) + weights[-1]
        off = (1 / (1 + np.exp(-score)) - good) / max(1, len(found))
        slope = np.append(np.bincount(bucket, value * off[row], BUCKETS), off.sum())
        past += slope ** 2
        weights -= rate * slope / np.sqrt(past)
    return weights


def classify_quality(docs: DataFrame, sample_rows: int = 5_000, threshold: float = 0.5) -> DataFrame:
    """``doc_id, votes, posterior, score, kept`` per row of ``docs``.

    ``posterior`` is the weak-label model's chance of a good text, estimated
    from the vote patterns of all rows; ``score`` is the trained scorer's, and
    ``kept`` says whether it reaches ``threshold``.  The scorer is fitted on a
    hashed sample of about ``sample_rows`` distinct texts, which bounds what the
    driver holds.  Null and blank texts get no votes, score 0 and are not kept.
    Repeated rows each return a row, an empty table none; other columns are ignored."""
    spark = docs.sparkSession

    def patterns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.Series([pattern_of(t) for t in batch["text"]], dtype=object).value_counts()
            yield pd.DataFrame({"votes": found.index.astype(object), "n": found.to_numpy()})

    # At most three to the power of the labellers patterns come to the driver.
    counted = (for_python(docs, "text").mapInPandas(patterns, "votes string, n long")
               .groupBy("votes").agg(F.sum("n").alias("n")).orderBy("votes").collect())
    table = np.array([["-0+".index(c) - 1 for c in r["votes"]] for r in counted], dtype=int).reshape(-1, LABELLERS)
    _, good = estimate_accuracies(table, np.array([r["n"] for r in counted], dtype=float))
    posterior = {r["votes"]: float(g) for r, g in zip(counted, good)}

    share = min(1.0, sample_rows / max(1, sum(r["n"] for r in counted)))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(buckets(t), return_counts=True) for t in batch["text"]]
            yield pd.DataFrame({"mark": batch["mark"], "votes": [pattern_of(t) for t in batch["text"]],
                                "buckets": [x for x, _ in found], "counts": [n for _, n in found]})

    # The driver gets at most BUCKETS numbers per text, however long the text is.
    chosen = (docs.select("text", F.xxhash64("text").alias("mark")).where("text is not null")
              .where(F.pmod("mark", F.lit(1 << 20)) < int(share * (1 << 20)) + 1))
    chosen = (for_python(chosen, "mark", "text").mapInPandas(features, "mark long, votes string, buckets array<int>, counts array<int>")
              .dropDuplicates(["mark"]).orderBy("mark").toPandas())
    weights = train_scorer(list(zip(chosen["buckets"], chosen["counts"])), np.array([posterior[v] for v in chosen["votes"]]))
    shared = spark.sparkContext.broadcast((weights, posterior))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, posterior = shared.value
        for batch in batches:
            marks = [pattern_of(t) for t in batch["text"]]
            found = [buckets(t) for t in batch["text"]]
            scores = np.array([1 / (1 + np.exp(-weights[x].mean() - weights[-1])) if len(x) else 0.0 for x in found])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "votes": marks, "posterior": [posterior.get(m) for m in marks],
                                "score": scores, "kept": scores >= threshold})

    rows = for_python(docs, F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInPandas(score, "doc_id long, votes string, posterior double, score double, kept boolean")
