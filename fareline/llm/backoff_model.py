"""Katz backoff language model of a corpus, and the probability it gives each text.

A word is predicted from the one before it.  Counts of word pairs are discounted
by Good-Turing; what that frees is spread over the words not yet seen after a
context, in proportion to their own probability, with weights that make every
context add up to one.

The model is the same at any size of the corpus; only where its parts are kept differs:

* Frequent words, each at least one in ``2 ** 21`` training tokens, which bounds
  their number.  Tasks hold them, with their probabilities and backoff weights.
* All other words are a stored table.
* Pairs of words.  Their number grows with the corpus, so they are a stored table
  dealt into shards.  Texts send the pairs they need to the shards and get
  sums back.  Pairs as frequent as frequent words are held by the tasks, so no
  shard is flooded by a common phrase.  All pairs that begin with the same rare
  word are in one shard, which finds that word's backoff weight from them.

Shards exchange arrays and not rows: most pairs are rare.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.tables import for_python, stored

END = b" "  # ends every text and stands before its first word; no word contains a blank
FREQUENT = 1 << 21
RARE = np.uint64(1 << 63)  # marks the code of a word that is not frequent
MIX = np.uint64(0x9E3779B97F4A7C15)
DISCOUNTED = 5  # counts above are taken as they are
BLOCK = 1 << 20  # tokens that a task gathers before it sends them
SHARD = 1 << 20  # training tokens per shard of the pairs
PACKED = "shard int, block long, before binary, after binary, numbers binary, times binary"


def is_held_out(doc_id: int | None, parts: int = 7, part: int = 2) -> bool:
    """Whether a text is left out of training: one in ``parts``, chosen by the checksum of its id."""
    return zlib.crc32(("" if doc_id is None else str(doc_id)).encode()) % parts == part


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, ``A-Z`` in lower case, and the end of the text."""
    return [*text.encode("utf-8", "replace").lower().split(), END] if text else [END]


def word_number(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word)


def discounts(kinds: np.ndarray) -> np.ndarray:
    """Factor of each count up to ``DISCOUNTED``, the next one standing for all
    larger counts; ``kinds[r]`` is how many kinds were seen ``r`` times.

    Katz's formula needs enough kinds of every count.  Where it gives no value
    between 0 and 1, one constant share of a count is taken off instead."""
    k = DISCOUNTED
    n = np.asarray(kinds, dtype=float)
    out = np.ones(k + 2)
    constant = n[1] / (n[1] + 2 * n[2]) if n[1] > 0 and n[2] > 0 else 0.5
    tail = (k + 1) * n[k + 1] / n[1] if n[1] > 0 else 1.0
    for r in range(1, k + 1):
        turing = (r + 1) * n[r + 1] / (r * n[r]) if n[r] > 0 else 1.0
        factor = (turing - tail) / (1 - tail) if tail < 1 else 0.0
        out[r] = factor if 0 < factor < 1 else (r - constant) / r
    return out


@dataclass
class Model:
    """What every task holds.  A frequent word's code is its place in the sorted
    ``numbers``; that of any other is its own number with the mark ``RARE``."""
    numbers: np.ndarray
    counts: np.ndarray      # training count of each frequent word
    tokens: int
    known: int              # different training words
    factors: np.ndarray     # discounts of word counts
    rest: float             # probability of any unknown word
    share: np.ndarray       # probability of each frequent word without a context
    pair_factors: np.ndarray | None = None
    seen: np.ndarray | None = None      # share of its count that a seen pair gets, per frequent context
    weight: np.ndarray | None = None    # backoff weight per frequent context
    pairs: np.ndarray | None = None     # keys of frequent pairs, and their counts
    pair_counts: np.ndarray | None = None

    def codes(self, numbers: np.ndarray) -> np.ndarray:
        if not len(self.numbers):
            return numbers | RARE
        at = np.minimum(np.searchsorted(self.numbers, numbers), len(self.numbers) - 1)
        return np.where(self.numbers[at] == numbers, at.astype(np.uint64), numbers | RARE)

    def own(self, counts: np.ndarray) -> np.ndarray:
        """Probability of words with these training counts, without a context; 0 is any unknown word."""
        factor = self.factors[np.minimum(counts, DISCOUNTED + 1)]
        return np.where(counts > 0, factor * counts / self.tokens, self.rest)

    def base(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 1) / (self.tokens + self.known + 1))

    def kept(self, counts: np.ndarray) -> np.ndarray:
        """Counts of pairs after discounting."""
        return self.pair_factors[np.minimum(counts, DISCOUNTED + 1)] * counts

    def chances(self, codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Probability of words without a context; only rare ones need their ``counts``."""
        out = self.own(counts)
        common = codes < RARE
        out[common] = self.share[codes[common].astype(np.int64)]
        return out


def backoff(n: np.ndarray, kept: np.ndarray, covered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(seen, weight)`` of contexts that occur ``n`` times, of which discounting
    leaves ``kept``, and whose next words have the probability ``covered`` by themselves."""
    # As with single words, something is always left for what was not seen.
    total = np.where(n - kept > 1e-9 * n, n, n + 1.0)
    left, open_share = 1 - kept / total, 1 - covered
    # After a context that was followed by every word there is nothing to back off to.
    full = open_share < 1e-12
    return np.where(full, 1 / np.maximum(kept, 1e-300), 1 / total), np.where(full, 0.0, left / np.where(full, 1.0, open_share))


def count_words(docs: DataFrame) -> DataFrame:
    """``(number, n)`` of every word in the training texts of ``docs(doc_id, text)``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for i, text in zip(batch["doc_id"], batch["text"]):
                if not is_held_out(None if pd.isna(i) else int(i)):
                    counts.update(words_of(text))
            if len(counts) > BLOCK // 2:
                yield table(counts)
                counts.clear()
        yield table(counts)

    def table(counts: Counter[bytes]) -> pd.DataFrame:
        numbers = np.fromiter(map(word_number, counts), np.uint64, len(counts))
        return pd.DataFrame({"number": numbers.view(np.int64), "n": np.fromiter(counts.values(), np.int64, len(counts))})

    return for_python(docs, "doc_id", "text").mapInPandas(run, "number long, n long").groupBy("number").agg(F.sum("n").alias("n"))


def word_model(words: DataFrame) -> Model:
    """The part of the model that needs no context."""
    kinds = [F.count_if(F.col("n") == r) for r in range(1, DISCOUNTED + 2)]
    tokens, known, *some = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), *kinds).first()
    top = words.where(F.col("n") * FREQUENT >= tokens).toPandas()
    numbers = top["number"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(numbers)
    counts = top["n"].to_numpy(np.int64)[order]
    factors = discounts(np.array([0, *some]))
    freed = sum((1 - factors[r]) * r * some[r - 1] for r in range(1, DISCOUNTED + 1))
    # Something is always left for unknown words, as if one had been seen.
    total = tokens if freed > 0 else tokens + 1
    model = Model(numbers[order], counts, total, known, factors, (freed or 1) / total, np.empty(0))
    model.share = model.own(counts)
    return model


def number_batch(batch: pd.DataFrame, known: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all words of a batch, text after text, and the words per text."""
    texts = [words_of(t) for t in batch["text"]]
    if len(known) > BLOCK // 2:
        known.clear()
    for word in set().union(*texts).difference(known):
        known[word] = word_number(word)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    return np.fromiter((known[w] for t in texts for w in t), np.uint64, int(lengths.sum())), lengths


def words_before(codes: np.ndarray, end: np.uint64) -> np.ndarray:
    """The word before each word.  Texts follow each other, so the end of one stands before the next."""
    return np.append(end, codes[:-1])


def pair_keys(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """One number per pair.  Frequent words keep their order, so sorted pairs shrink when written."""
    return np.where((before | after) < RARE, before << np.uint64(22) | after, before * MIX + after | RARE)


def shards_of(before: np.ndarray, after: np.ndarray, shards: int) -> np.ndarray:
    """Pairs that begin with the same rare word share a shard; others are spread."""
    route = np.where(before >= RARE, before, pair_keys(before, after))
    return ((route ^ route >> np.uint64(32)) * MIX >> np.uint64(33)) % np.uint64(shards)


def _bytes(values: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on: equal ones stand together and shrink when written."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _values(raw: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(width, -1).T).view(kind).ravel()


def dealt(shard: np.ndarray, block: int, **columns: np.ndarray) -> pd.DataFrame:
    """The entries of ``columns`` in one row per shard that gets any."""
    order = np.argsort(shard, kind="stable")
    found, starts = np.unique(shard[order], return_index=True)
    parts = [order[a:b] for a, b in zip(starts, [*starts[1:], len(order)])]
    return pd.DataFrame({"shard": found.astype(np.int32), "block": np.full(len(found), block),
                         **{name: [_bytes(values[p]) for p in parts] for name, values in columns.items()}})


def _joined(rows: pd.DataFrame, **kinds: type) -> list[np.ndarray]:
    return [np.concatenate([_values(x, kind) for x in rows[name]]) if len(rows) else np.empty(0, kind) for name, kind in kinds.items()]


def count_pairs(docs: DataFrame, model: Model, shards: int) -> DataFrame:
    """The different word pairs of the training texts in rows of ``PACKED`` arrays:
    ``times`` is how often a pair occurs and ``numbers`` how often its second word does, if that is rare.

    A rare word's pairs first meet by that word, which gives its count, and then go to their shard."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, known = [], 0, {}
        own = shared.value
        end = own.codes(np.array([word_number(END)], np.uint64))[0]
        for batch in batches:
            train = [not is_held_out(None if pd.isna(i) else int(i)) for i in batch["doc_id"]]
            numbers, _ = number_batch(batch[train], known)
            if len(numbers):
                codes = own.codes(numbers)
                held.append((words_before(codes, end), codes))
                size += len(numbers)
            if size > BLOCK:
                yield table(held)
                held, size = [], 0
        if held:
            yield table(held)

    def table(held: list[tuple]) -> pd.DataFrame:
        before, after = (np.concatenate(x) for x in zip(*held))
        _, first, times = np.unique(pair_keys(before, after), return_index=True, return_counts=True)
        before, after = before[first], after[first]
        rare = after >= RARE
        shard = shards_of(np.where(rare, after, before), after, shards)
        return dealt(shard, 0, before=before, after=after, numbers=np.zeros(len(after), np.int8), times=times)

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        before, after, times = _joined(rows, before=np.uint64, after=np.uint64, times=np.int64)
        _, first, place = np.unique(pair_keys(before, after), return_index=True, return_inverse=True)
        before, after, counts = before[first], after[first], np.bincount(place, times).astype(np.int64)
        numbers, rare = np.zeros(len(after), np.int64), after >= RARE
        _, place = np.unique(after[rare], return_inverse=True)
        numbers[rare] = np.bincount(place, counts[rare])[place]
        out = dealt(shards_of(before, after, shards), 0, before=before, after=after, numbers=numbers, times=counts)
        kinds = np.bincount(np.minimum(counts, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[:-1]
        return out.assign(kinds=[kinds, *[None] * (len(out) - 1)])

    sent = for_python(docs, "doc_id", "text").mapInPandas(run, PACKED)
    return sent.groupBy("shard").applyInPandas(merge, f"{PACKED}, kinds array<long>")


def add_contexts(model: Model, pairs: DataFrame) -> Model:
    """The model with its discounts and backoff weights, from the stored ``pairs``.

    Only frequent words get theirs here, so all weights fit into bounded arrays."""
    kinds = pairs.select(F.posexplode("kinds")).groupBy("pos").agg(F.sum("col")).collect()
    model.pair_factors = discounts(np.array([n for _, n in sorted(map(tuple, kinds))] or [0] * (DISCOUNTED + 2)))
    shared = pairs.sparkSession.sparkContext.broadcast(model)
    limit = model.tokens / FREQUENT

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = shared.value
        size = len(own.share)
        sums = np.zeros((3, size))
        for batch in batches:
            before, after, numbers, counts = _joined(batch, before=np.uint64, after=np.uint64, numbers=np.int64, times=np.int64)
            common = before < RARE
            before, after, numbers, counts = before[common], after[common], numbers[common], counts[common]
            for row, values in zip(sums, (counts, own.kept(counts), own.chances(after, numbers))):
                row += np.bincount(before.astype(np.int64), values, size)
            top = (counts >= limit) & (counts > DISCOUNTED) & (after < RARE)
            yield pd.DataFrame({"key": pair_keys(before[top], after[top]).view(np.int64), "n": counts[top], "kept": 0.0, "covered": 0.0, "pair": True})
        used = np.flatnonzero(sums[0])
        yield pd.DataFrame({"key": used, "n": sums[0][used].astype(np.int64), "kept": sums[1][used], "covered": sums[2][used], "pair": False})

    found = (pairs.select("before", "after", "numbers", "times").mapInPandas(run, "key long, n long, kept double, covered double, pair boolean")
             .groupBy("pair", "key").agg(F.sum("n").alias("n"), F.sum("kept").alias("kept"), F.sum("covered").alias("covered")).toPandas())
    top = found[found["pair"]]
    keys = top["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    model.pairs, model.pair_counts = keys[order], top["n"].to_numpy(np.int64)[order]
    sums = found[~found["pair"]]
    at, n, kept, covered = (sums[c].to_numpy() for c in ("key", "n", "kept", "covered"))
    model.seen, model.weight = np.ones(len(model.share)), np.ones(len(model.share))
    model.seen[at], model.weight[at] = backoff(n, kept, covered)
    return model


def _places(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted key stands in the sorted ``keys``; their number if it does not."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, len(keys))


class Shard:
    """The pairs of one shard, ready for lookups."""

    def __init__(self, model: Model, table: pd.DataFrame):
        before, after, numbers, counts = _joined(table, before=np.uint64, after=np.uint64, numbers=np.int64, times=np.int64)
        self.model, kept, alone = model, model.kept(counts), model.chances(after, numbers)
        rare = before >= RARE
        self.contexts, place = np.unique(before[rare], return_inverse=True)
        sums = [np.bincount(place, x[rare], len(self.contexts)) for x in (counts, kept, alone)]
        # A word that was never a context leaves everything to the next word alone.
        self.seen, self.weight = (np.append(x, 1.0) for x in backoff(*sums))
        keys = pair_keys(before, after)
        order = np.argsort(keys)
        self.keys = keys[order]
        # The probability of a rare word alone is added where its count is known, so it is taken off here.
        self.kept = np.append((kept / np.where(after >= RARE, alone, 1.0))[order], 0.0)

    def logs(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Log probability of the second word of each pair: from its count if the pair
        was seen, else from the word alone.  For rare words it is relative to that of the word alone."""
        own, rare, common = self.model, before >= RARE, after < RARE
        place = _places(self.contexts, before[rare])
        seen, weight = np.empty(len(before)), np.empty(len(before))
        seen[rare], weight[rare] = self.seen[place], self.weight[place]
        at = before[~rare].astype(np.int64)
        seen[~rare], weight[~rare] = own.seen[at], own.weight[at]
        weight[common] *= own.share[after[common].astype(np.int64)]
        kept = self.kept[_places(self.keys, pair_keys(before, after))]
        return np.log10(np.maximum(np.where(kept > 0, kept * seen, weight), 1e-300))


SUMS = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def score_texts(docs: DataFrame, model: Model, words: DataFrame, pairs: DataFrame, shards: int) -> DataFrame:
    """One row per text of ``docs(doc_id, text)``: the columns of ``SUMS``.

    Frequent words and pairs are scored where the text is read.  The others are
    sent to the shards of ``pairs`` and joined with ``words``; a text's parts are
    added up at last."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, known = shared.value, {}
        end = own.codes(np.array([word_number(END)], np.uint64))[0]
        row = TaskContext.get().partitionId() << 40
        wanted, block, size = [], row, 0
        for batch in batches:
            numbers, lengths = number_batch(batch, known)
            rows = np.repeat(np.arange(row, row + len(batch)), lengths)
            codes = own.codes(numbers)
            common = codes < RARE
            counts = own.counts[codes[common].astype(np.int64)]
            before = words_before(codes, end)
            place = _places(own.pairs, pair_keys(before, codes))
            held = place < len(own.pairs)
            # Frequent pairs are scored here, others by a shard; rare words get their own part from the word table.
            logs = np.zeros(len(codes))
            logs[held] = np.log10(own.kept(own.pair_counts[place[held]]) * own.seen[before[held].astype(np.int64)])
            here, n = rows - row, len(batch)
            ids = [None if pd.isna(i) else int(i) for i in batch["doc_id"]]
            yield pd.DataFrame({"shard": -1, "row": np.arange(row, row + n), "doc_id": pd.array(ids, "Int64"), "held_out": [is_held_out(i) for i in ids],
                                "n_tokens": lengths, "n_known": np.bincount(here[common], minlength=n),
                                "base_score": np.bincount(here[common], own.base(counts), n), "score": np.bincount(here, logs, n)})
            yield pd.DataFrame({"shard": -2, "row": rows[~common], "number": numbers[~common].view(np.int64)})
            wanted.append((before[~held], codes[~held], rows[~held] - block))
            size += int((~held).sum())
            row += n
            if size > BLOCK:
                yield send(wanted, block)
                wanted, block, size = [], row, 0
        if wanted:
            yield send(wanted, block)

    def send(wanted: list[tuple], block: int) -> pd.DataFrame:
        before, after, rows = (np.concatenate(x) for x in zip(*wanted))
        # Codes of rare words are long; they stand together so that the short ones shrink.
        order = np.argsort(2 * (before >= RARE).astype(np.int8) + (after >= RARE), kind="stable")
        before, after, rows = before[order], after[order], rows[order]
        return dealt(shards_of(before, after, shards), block, before=before, after=after, numbers=rows.astype(np.int32))

    columns = [f.split()[0] for f in f"{PACKED}, number long, {SUMS}".split(", ")]

    def padded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for out in run(batches):
            yield out.reindex(columns=columns)

    read = stored(for_python(docs, "doc_id", "text").mapInPandas(padded, f"{PACKED}, number long, {SUMS}"))

    def answer(key: tuple, sent: pd.DataFrame, table: pd.DataFrame) -> pd.DataFrame:
        shard = Shard(shared.value, table)
        out = []
        for block, raw_before, raw_after, raw_rows in zip(sent["block"], sent["before"], sent["after"], sent["numbers"]):
            found, place = np.unique(_values(raw_rows, np.int32), return_inverse=True)
            sums = np.bincount(place, shard.logs(_values(raw_before, np.uint64), _values(raw_after, np.uint64)))
            out.append((block, _bytes(found), _bytes(sums)))
        return pd.DataFrame(out, columns=["block", "rows", "sums"])

    def add_up(answers: pd.DataFrame) -> pd.DataFrame:
        rows, place = np.unique(np.concatenate([_values(x, np.int32) for x in answers["rows"]]), return_inverse=True)
        sums = np.bincount(place, np.concatenate([_values(x, np.float64) for x in answers["sums"]]))
        return pd.DataFrame({"row": rows.astype(np.int64) + int(answers["block"].iloc[0]), "n_known": 0, "base_score": 0.0, "score": sums})

    # All answers to a block hold no more entries than the block has tokens.
    answers = read.where("shard >= 0").groupBy("shard").cogroup(pairs.groupBy("shard")).applyInPandas(answer, "block long, rows binary, sums binary")
    by_pairs = answers.groupBy("block").applyInPandas(add_up, "row long, n_known long, base_score double, score double")
    # What a word that is not frequent has alone; the shards answer relative to it.
    factors = F.array(*[F.lit(float(x)) for x in model.factors])
    own = F.when(F.col("n").isNull(), F.lit(float(model.rest))).otherwise(
        factors[F.least("n", F.lit(DISCOUNTED + 1)).cast("int")] * F.col("n") / F.lit(float(model.tokens)))
    base = F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(float(model.tokens + model.known + 1)))
    rare = read.where("shard = -2").select("row", "number").join(words.withColumnRenamed("number", "_number"), F.col("number") == F.col("_number"), "left")
    by_words = rare.groupBy("row").agg(F.count("n").alias("n_known"), F.sum(base).alias("base_score"),
                                       F.sum(F.log10(own)).alias("score"))
    names = [f.split()[0] for f in SUMS.split(", ")]
    parts = (read.where("shard = -1").select(*names).unionByName(by_pairs, allowMissingColumns=True).unionByName(by_words, allowMissingColumns=True))
    added = [F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")]
    return parts.groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), *added)


def score_corpus(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)`` per row of ``docs``.

    The model learns from all texts but one in seven.  ``score`` is the log10
    probability of the whole text with its end, ``base_score`` that of single
    words with one added to each count; ``n_known`` words occur in training.
    Null and blank texts are an end alone.  A null id counts as an empty one and trains.
    Repeated rows each return a row and an empty table none; other columns are ignored."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    words = stored(count_words(texts))
    model = word_model(words)
    shards = max(1, -(-model.tokens // SHARD))
    pairs = stored(count_pairs(texts, model, shards))
    model = add_contexts(model, pairs)
    trained = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return score_texts(texts, model, words, pairs, shards).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(trained).cast("long").alias("train_tokens"), "base_score", "score")
