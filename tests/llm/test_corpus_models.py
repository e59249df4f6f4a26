"""Language model, filter audit and spelling variants against plain versions.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from fareline.llm import backoff_model, spelling, text_tries

SCHEMA = "doc_id long, text string, lang string, n long, part string, word string"
RANDOM = random.Random(11)
WORDS = sorted({"".join(RANDOM.choices("abcdé", k=RANDOM.randint(2, 7))) for _ in range(250)})
LONG = " ".join(RANDOM.choices(WORDS, k=5000))


def sentence(n: int) -> str:
    return " ".join(RANDOM.choices(WORDS, weights=range(1, len(WORDS) + 1), k=n))


TEXTS = [None, "", " \n\t ", "X", "ABC def #1", LONG, LONG + " end", LONG, *[sentence(RANDOM.randint(1, 300)) for _ in range(60)]]
TEXTS += [TEXTS[9], TEXTS[9], TEXTS[12].upper(), "na " * 900]


@pytest.fixture(scope="module")
def rows():
    """Odd rows: nulls, empty and long texts, copies, repeated rows, a repeated and a missing id, and clashing columns."""
    found = [(i, t, (None, "", "en", "fr")[i % 4], 1, "x", "y") for i, t in enumerate(TEXTS)]
    return [*found, found[9], found[9], (None, TEXTS[10], "en", 1, "x", "y"), (None, "only here", "en", 1, "x", "y"), (3, TEXTS[11], "en", 1, "x", "y")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower_words(text):
    return [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [" "]


def backoff_scores(rows):
    """The model in plain dictionaries, every word being a frequent one."""
    train = [lower_words(r[1]) for r in rows if zlib.crc32(str("" if r[0] is None else r[0]).encode()) % 7 != 2]
    counts = Counter(w for t in train for w in t)
    pairs = Counter(p for t in train for p in zip([" ", *t], t))
    total, k = sum(counts.values()), backoff_model.DISCOUNTED

    def factors(c):
        return backoff_model.discounts(np.array([sum(1 for n in c.values() if n == r) for r in range(k + 2)]))

    single, double = factors(counts), factors(pairs)
    own = {w: single[min(n, k + 1)] * n / total for w, n in counts.items()}
    unknown = 1 - sum(own.values())
    after = {}
    for (a, b), n in pairs.items():
        after.setdefault(a, {})[b] = n

    def chance(a, b):
        seen = after.get(a, {})
        n = sum(seen.values())
        kept = {w: double[min(c, k + 1)] * c for w, c in seen.items()}
        n = n if sum(kept.values()) < n * (1 - 1e-9) else n + 1
        if b in seen:
            return kept[b] / n
        left = (n - sum(kept.values())) / n if seen else 1.0
        return left * own.get(b, unknown) / (1 - sum(own[w] for w in seen))

    # Every context adds up to one, the unknown word included.
    for a in [*list(after)[:40], "never seen"]:
        assert sum(chance(a, b) for b in [*counts, None]) == pytest.approx(1)
    out = []
    for i, text, *_ in rows:
        words = lower_words(text)
        out.append((i, len(words), sum(w in counts for w in words), total,
                    sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words),
                    sum(np.log10(chance(a, b)) for a, b in zip([" ", *words], words))))
    return out


def by_text(found):
    return sorted(found, key=lambda r: (r[0] is None, r[0] or 0, r[1], r[4]))


def test_backoff_scores_equal_a_plain_model(docs, rows):
    found = [(r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"], r["score"]) for r in backoff_model.score_corpus(docs).collect()]
    wanted = backoff_scores(rows)
    assert len(found) == len(rows)
    for a, b in zip(by_text(found), by_text(wanted)):
        assert a[:4] == b[:4]
        assert a[4:] == pytest.approx(b[4:], rel=1e-9)


def test_rare_words_and_shards_keep_the_scores_proper(docs, rows, monkeypatch):
    plain = {(r[0], r[1], round(r[4], 6)) for r in backoff_scores(rows)}
    monkeypatch.setattr(backoff_model, "FREQUENT", 300)
    monkeypatch.setattr(backoff_model, "BLOCK", 2000)
    monkeypatch.setattr(backoff_model, "SHARD", 1000)
    found = backoff_model.score_corpus(docs).collect()
    # Counts and the plain score do not depend on which words are frequent.
    assert {(r["doc_id"], r["n_tokens"], round(r["base_score"], 6)) for r in found} == plain
    held = [r for r in found if r["held_out"] and r["n_tokens"] > 50]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


@pytest.mark.parametrize("frequent", [1, 300])
def test_scores_do_not_depend_on_which_words_are_frequent(docs, rows, monkeypatch, frequent):
    monkeypatch.setattr(backoff_model, "FREQUENT", frequent)
    monkeypatch.setattr(backoff_model, "BLOCK", 2000)
    monkeypatch.setattr(backoff_model, "SHARD", 1000)
    found = [(r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"], r["score"]) for r in backoff_model.score_corpus(docs).collect()]
    for a, b in zip(by_text(found), by_text(backoff_scores(rows)), strict=True):
        assert a[:4] == b[:4]
        assert a[4:] == pytest.approx(b[4:], rel=1e-9)


def test_backoff_model_of_an_empty_table(empty):
    assert backoff_model.score_corpus(empty).collect() == []


def plain_audit(rows, labels):
    first = {}
    for i, text, *_ in rows:
        if i is not None:
            first[text or ""] = min(first.get(text or "", i), i)
    texts = []
    for i, text, lang, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": text in first and (i is None or first[text] < i)}
        texts.append((lang or "", {f for f in fails if fails[f]}, *labels.get(i, (0, 0))))
    out, shapley = {}, Counter()
    for part in {t[0] for t in texts}:
        for order in permutations("ABCDE"):
            here = [t for t in texts if t[0] == part]
            gone = []
            for step, f in enumerate(order, 1):
                removed = [t for t in here if f in t[1]]
                redundant = sum(f in t[1] for t in gone)
                here, gone = [t for t in here if f not in t[1]], gone + removed
                shapley[part, f] += len(removed)
                out[part, "".join(order), step] = [len(here), len(removed), redundant, sum(t[0] == part and t[1] == {f} for t in texts),
                                                   sum(t[2] == 1 for t in removed), sum(t[3] == 1 for t in removed)]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


@pytest.mark.parametrize("block", [1 << 25, 3000])
def test_filter_audit_equals_removing_texts_step_by_step(spark, docs, rows, monkeypatch, block):
    monkeypatch.setattr(text_tries, "BLOCK_BYTES", block)
    labels = {i: (i % 2, i % 3 % 2) for i in range(0, 60)}
    table = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(None, 1, 1), (70, None, None)], "doc_id long, quality int, toxic int")
    found = text_tries.audit_orders(text_tries.failures(docs), table).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == plain_audit(rows, labels)
    assert len(found) == 3 * 600


def test_prefix_ranges_split_a_common_opening(spark):
    texts = spark.createDataFrame([("same opening " * 20 + str(i),) for i in range(50)] + [("other",)], "text string")
    keys = texts.select(text_tries.adaptive_prefix(texts, 2000).alias("k")).distinct().count()
    assert keys == 51
    assert texts.select(text_tries.adaptive_prefix(texts, 1 << 20).alias("k")).distinct().count() == 2


def test_filter_audit_of_an_empty_table(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert text_tries.audit_orders(text_tries.failures(empty), labels).collect() == []


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_groups(counts):
    out = {}
    for word, n in counts.items():
        near = [w for w in counts if one_apart(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best is not None and counts[best] >= 2 * n else None
        out[word] = (form, n, len(near), counts[form] if form else None)
    result = {}
    for word, (form, *rest) in out.items():
        root = word
        while out[root][0] is not None:
            root = out[root][0]
        result[word] = (form, root, *rest)
    return result


def test_spelling_groups_equal_comparing_all_words(spark):
    words = {"".join(RANDOM.choices("abé", k=RANDOM.randint(1, 6))): RANDOM.randint(1, 60) for _ in range(400)}
    words |= {"aaaa": 900, "aaaaa": 450, "aaaaaa": 225, "aaaaaaa": 100, "日本語の文": 9, "日本語文": 20, "𝒳bcde": 4, "𝒳bcd": 2}
    table = spark.createDataFrame([(w, n, "clash") for w, n in words.items()], "word string, n long, form string")
    found = {r["word"]: tuple(r)[1:] for r in spelling.group_variants(table).collect()}
    assert found == plain_groups(words)


def test_words_are_counted_after_known_damage(docs, rows, empty):
    counts = Counter()
    for i, text, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate({c: c + 32 for c in range(65, 91)})
            h = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            counts[run[:h % len(run)] + run[h % len(run) + 1:] if h % 97 == 0 else run] += 1
    found = {r["word"]: r["n"] for r in spelling.word_counts(docs, every=97).collect()}
    assert found == {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    assert spelling.group_variants(spelling.word_counts(empty)).collect() == []
