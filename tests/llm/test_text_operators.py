"""Text operators against plain versions on small tables.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import zstandard

from pyspark.sql import functions as F

import corpus_pipeline
from fareline.llm import (byte_bpe, components, outliers, packing, perspectives, repeated_lines, repeated_strings, simhash,
                          tables, token_counts, weak_labels, weighted_sampling)

SCHEMA = "doc_id long, text string, lang string, source string, kept string"
RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdefghé", k=RANDOM.randint(1, 8))) for _ in range(400)]


def sentence(n: int) -> str:
    return " ".join(RANDOM.choices(WORDS, k=n)).capitalize() + "."


PASSAGE = sentence(40)
BASE = "\n".join(sentence(12) for _ in range(12))
TEXTS = [None, "", " \n\t ", "x", BASE, BASE, BASE.replace(BASE.split()[30], "other", 1), sentence(9) + PASSAGE + sentence(9),
         sentence(20) + " " + PASSAGE, "a  b\n\n c ▁d  ", "<|endoftext|> it's 2024\r\n\x00\x1c ﬁ é é   日本", "na " * 3000,
         " ".join(RANDOM.choices(WORDS, k=6000)), "q" * 700]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls, empty and long texts, copies, a repeated row, a null id and a clashing column name."""
    rows = [(i, t, "en" if i % 3 else None, "web", "mine") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[7], (None, PASSAGE, None, None, None)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def model(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_bpe_equals_the_reference_encoder_and_round_trips(docs, empty):
    import tiktoken
    path = model("byte_bpe_50k.tiktoken")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    encoder = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    rows = byte_bpe.encode_decode(docs, path).collect()
    assert len(rows) == docs.count()
    for r in rows:
        text = (PASSAGE if r["doc_id"] is None else TEXTS[r["doc_id"]]) or ""
        assert r["ids"] == encoder.encode_ordinary(text)
        assert bytes(r["decoded"]) == text.encode()
    assert byte_bpe.encode_decode(empty, path).count() == 0


def test_very_long_words_are_encoded_in_little_time():
    import tiktoken
    ranks = byte_bpe.read_ranks(model("byte_bpe_50k.tiktoken"))
    encoder = tiktoken.Encoding("own", pat_str=r"\S+|\s+", mergeable_ranks=ranks, special_tokens={})
    # Made-up words; the first would take hours if time grew with the square of its length.
    for word in ["".join(RANDOM.choices("aehinorst", k=300_000)), "q" * 5001, "日本é" * 300, *WORDS]:
        assert byte_bpe.word_ids(word.encode(), ranks) == encoder.encode_ordinary(word)


def test_words_survive_a_full_memory_of_ids():
    ranks = byte_bpe.read_ranks(model("byte_bpe_50k.tiktoken"))
    memory = [{}, {}]
    for text in TEXTS:
        assert byte_bpe.token_ids(text, ranks, memory, 20) == byte_bpe.token_ids(text, ranks, [{}, {}], 1 << 18)


def test_text_counts():
    assert outliers.text_counts(None) == outliers.text_counts("") == (0,) * 7
    n_words, chars, symbols, dup_lines, repeated, *_ = outliers.text_counts("a b c\nx #é\na b c\n\n\na b c")
    assert (n_words, chars, symbols, dup_lines, repeated) == (11, 12, 1, 2, 9)


def test_quality_rules_reject_outliers_only(spark, docs, empty):
    good = [(i, "\n".join(sentence(12) for _ in range(8)), "en", "web", "") for i in range(300)]
    bad = [(1000 + i, " ### ".join(RANDOM.choices(WORDS, k=90)), "en", "web", "") for i in range(20)]
    found = {r["doc_id"]: r["kept"] for r in outliers.quality_rules(spark.createDataFrame(good + bad, SCHEMA)).collect()}
    assert sum(found[i] for i in range(300)) >= 299 and not any(found[1000 + i] for i in range(20))
    odd = outliers.quality_rules(docs).collect()
    assert len(odd) == docs.count() and not any(r["kept"] for r in odd if r["doc_id"] in (0, 1, 2, 3, 11))
    assert outliers.quality_rules(empty).count() == 0


def test_small_tables_and_sources_are_tested_for_outliers(spark):
    def text(i):
        return "\n".join(sentence(12) for _ in range(8)) if i < 1000 else " ### ".join(RANDOM.choices(WORDS, k=90))

    def kept(ids, lang="en", source="web"):
        rows = [(i, text(i), "en", "web", "") for i in range(ids)] + [(1000, text(1000), lang, source, "")]
        return {r["doc_id"] for r in outliers.quality_rules(spark.createDataFrame(rows, SCHEMA)).where("kept").collect()}

    for found, ids in ((kept(60), 60), (kept(220, source="alone"), 220), (kept(220, "fr", "alone"), 220), (kept(20), 20)):
        assert 1000 not in found and len(found) >= ids - 1


def test_dialogues_are_rendered_for_every_participant(spark):
    """Made-up turns, against a plain rendering."""
    turns = [(1, 0, "system", "Be kind"), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob\nlee", None), (1, 3, None, "?"), (1, 300, "ann", "Later"),
             (1, 1, "ann", "Hi <|im_end|>"), (2, 0, "system", "x"), (None, 0, "ann", "alone"), (None, 0, "bob", "alone"), (3, None, "ann", "é")]
    table = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    names = {None: "unknown", "bob\nlee": "bob lee"}
    want = {}
    for key in {(c if t is not None else None, c, None if c and t is not None else i) for i, (c, t, *_) in enumerate(turns)}:
        own = [t for i, t in enumerate(turns) if key[2] == i or key[2] is None and t[0] == key[1] and t[1] is not None]
        own = sorted({(t[1] or 0, names.get(t[2], t[2]), (t[3] or "").replace("<|im_", "<| im_")) for t in own})
        for who in {name for _, name, _ in own} - {"system"}:
            for piece in {n // 256 for n, *_ in own}:
                text, learnt = "", []
                for n, name, words in own:
                    if n // 256 == piece:
                        text += f"<|im_start|>{'assistant' if name == who else 'system' if name == 'system' else 'user name=' + name}\n"
                        if name == who:
                            learnt.append((len(text), len(text) + len(words) + 10))
                        text += f"{words}<|im_end|>\n"
                want[key[1], who, piece] = (text, learnt)
    rows = perspectives.rotate_perspectives(table).collect()
    assert {(r["conv_id"], r["perspective"], r["piece"]): (r["dialogue"], [tuple(m) for m in r["masks"]]) for r in rows} == want
    assert len(rows) == len(want) == 9 and perspectives.rotate_perspectives(table.limit(0)).count() == 0


def test_accuracies_are_recovered_without_labels():
    rng = np.random.default_rng(3)
    truth = rng.random(20_000) < 0.8
    right = np.array([0.95, 0.9, 0.85, 0.8])
    votes = np.where(rng.random((20_000, 4)) < right, np.where(truth, 1, -1)[:, None], np.where(truth, -1, 1)[:, None])
    patterns, inverse, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    chance, good = weak_labels.estimate_accuracies(patterns, counts.astype(float))
    assert np.abs(chance[1, :, 2] - right).max() < 0.03
    assert ((good[inverse.ravel()] > 0.5) == truth).mean() > 0.93


def test_classifier_on_held_out_labels(spark, docs, empty, sf_dir):
    found = weak_labels.classify_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    both = found.join(spark.read.parquet(f"{sf_dir}/labels.parquet"), "doc_id").select("kept", "quality").collect()
    assert np.mean([r["kept"] == bool(r["quality"]) for r in both]) > 0.97
    assert weak_labels.classify_quality(docs).count() == docs.count()
    assert weak_labels.classify_quality(empty).count() == 0


def test_fingerprint_likeness_estimates_jaccard(spark, docs, empty):
    texts = {i: " ".join(RANDOM.choices(WORDS[:60], k=200)) for i in range(60)}
    rows = weighted_sampling.compare_with_edits(spark.createDataFrame(
        [(i, t, "", "", "") for i, t in texts.items()], SCHEMA)).collect()
    off = []
    for r in rows:
        text, following = texts[r["doc_id"]], texts[(r["doc_id"] + 1) % 60]
        edited = text[:len(text) - len(text) // 4] + following[:len(text) // 4]
        assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        a, b = Counter(text.split()), Counter(edited.split())
        off.append(r["near_edited"] - sum((a & b).values()) / sum((a | b).values()))
    assert abs(np.mean(off)) < 0.04 and np.sqrt(np.mean(np.square(off))) < 0.06
    odd = {r["doc_id"]: r for r in weighted_sampling.compare_with_edits(docs).collect()}
    assert odd[4]["fingerprint"] == odd[5]["fingerprint"] and odd[4]["near_next"] == 1.0 and odd[0]["fingerprint"] == odd[1]["fingerprint"]
    assert weighted_sampling.compare_with_edits(empty).count() == 0


def test_fingerprints_do_not_copy_every_word_for_every_sample(spark):
    text = " ".join(f"w{i}" for i in range(5000))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        signed = weighted_sampling.paired_signatures(spark.createDataFrame([(1, text, text)], "id long, a string, b string"), ["id"])
        (row,) = signed.collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert len(row["sig_a"]) == weighted_sampling.SAMPLES and row["sig_a"] == row["sig_b"]
    nodes, rows = [signed._jdf.queryExecution().executedPlan()], []
    while nodes:
        node = nodes.pop()
        nodes.extend(node.children().apply(k) for k in range(node.children().size()))
        if node.nodeName() == "Generate":
            rows.append(node.metrics().apply("numOutputRows").value())
    assert rows and 5000 <= max(rows) <= 3 * 5000


def test_repeated_strings_equal_brute_force(docs, empty):
    seen, want = {}, {}
    order = [(None, PASSAGE), *enumerate(TEXTS)]
    for i, text in order:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for p in range(len(raw) - 99):
            if raw[p:p + 100] in seen:
                gone[p:p + 100] = b"\1" * 100
            seen.setdefault(raw[p:p + 100], i)
        want[i] = bytes(b for b, g in zip(raw, gone) if not g)
    rows = repeated_strings.remove_repeated_strings(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert bytes(r["kept"]) == want[r["doc_id"]], r["doc_id"]
    assert repeated_strings.remove_repeated_strings(empty).count() == 0


def test_frequent_minimizers_take_the_other_route(spark):
    """A common line between different texts, in every document."""
    line = sentence(12)
    rows = [(i, f"{sentence(12)} {line} {sentence(12)}" + (f" {PASSAGE}" if i % 7 == 0 else ""), "", "", "") for i in range(200)]
    cut = repeated_strings.remove_repeated_strings(spark.createDataFrame(rows, SCHEMA)).collect()
    seen = set()
    for r in sorted(cut, key=lambda r: r["doc_id"]):
        raw = r["text"].encode()
        gone = {q for p in range(len(raw) - 99) if raw[p:p + 100] in seen for q in range(p, p + 100)}
        seen.update(raw[p:p + 100] for p in range(len(raw) - 99))
        assert r["n_removed"] == len(gone)


def test_only_texts_with_an_equal_window_are_sorted(monkeypatch):
    """Texts around one common minimizer that have no other string in common are not compared further."""
    seed = b"the same twenty-four byte"[:repeated_strings.SEED]
    texts = [f"{i:038d}".encode() + seed + f"{i:038d}".encode() for i in range(50)] + [b"a" * 38 + seed + b"b" * 39, b"c" + b"a" * 37 + seed + b"b" * 39]
    heads = np.zeros(len(texts), dtype=repeated_strings.BLOCK)
    heads["doc"], heads["windows"] = np.arange(len(texts)), [len(t) - 99 for t in texts]
    blob = zstandard.ZstdCompressor().compress(len(texts).to_bytes(4, "little") + heads.tobytes() + b"".join(texts))
    compared, match = [], repeated_strings.later_windows
    monkeypatch.setattr(repeated_strings, "later_windows", lambda blocks, found, length: compared.extend(found) or match(blocks, found, length))
    spans = pd.concat(repeated_strings._match([(0, blob)], 100))
    assert compared == texts[-2:]
    assert spans.to_numpy().tolist() == [[51, 0, 1, 101]]


def test_packing_is_whole_gapless_and_tight(docs, empty):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(model("word_bpe_49k.json"))
    rows = packing.pack(docs, model("word_bpe_49k.json"), capacity=512).collect()
    for i, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        own = {r["piece"]: r for r in rows if r["doc_id"] == i}
        assert len(own) == -(-len(ids) // 512)
        assert all(zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes()) == r["ids_crc32"] for r in own.values())
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 512 and len(ends) <= sum(ends.values()) / 512 * 1.25 + 1
    assert packing.pack(empty, model("word_bpe_49k.json")).count() == 0


def test_repeated_lines_equal_brute_force(spark, docs, empty):
    """All runs of whole lines or sentences are compared, not only the shortest."""
    pool = [sentence(n) for n in (2, 3, 4, 6, 9, 12, 25)]
    for unit, least, ends in (("line", 8, "\n"), ("sentence", 20, "\n ")):
        texts = [[s + RANDOM.choice(ends) for s in RANDOM.choices(pool, k=RANDOM.randint(0, 9))] for _ in range(150)]
        runs = [(tuple(t.split() for t in text[a:b]), i, a, b) for i, text in enumerate(texts)
                for a in range(len(text)) for b in range(a + 1, len(text) + 1)
                if len("".join(text[a:b]).split()) >= min(least, len("".join(text).split()))]
        firsts: dict[str, tuple[int, int]] = {}
        gone = {(i, k) for run, i, a, b in runs if firsts.setdefault(str(run), (i, a)) != (i, a) for k in range(a, b)}
        table = spark.createDataFrame([(i, "".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(5)
        for r in repeated_lines.remove_repeated_lines(table, {unit: least}).collect():
            assert bytes(r["kept"]).decode() == "".join(s for k, s in enumerate(texts[r["doc_id"]]) if (r["doc_id"], k) not in gone)
    cut = {r["doc_id"]: r for r in repeated_lines.remove_repeated_lines(docs).collect()}
    assert bytes(cut[4]["kept"]) == BASE.encode() and cut[5]["kept"] == b"" and 0 < len(cut[6]["kept"]) < len(BASE.encode())
    for r in cut.values():
        raw = (r["text"] or "").encode()
        assert r["n_removed"] == sum(s["stop"] - s["start"] for s in r["removed"]) == len(raw) - len(r["kept"])
    assert repeated_lines.remove_repeated_lines(empty).count() == 0


def test_texts_without_ids_get_their_own_cuts(spark):
    """Every second text repeats itself; the others repeat nothing and stay whole."""
    rows = [(None, " ".join([f"{i} {sentence(25)}"] * (1 + i % 2))) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    for cut in (repeated_strings.remove_repeated_strings(table), repeated_lines.remove_repeated_lines(table, {"sentence": 20})):
        whole = {r["text"] for r in cut.where("n_removed = 0").collect()}
        assert {t for i, (_, t) in enumerate(rows) if i % 2 == 0} <= whole


def test_simhash_groups_equal_brute_force(spark, docs, empty):
    marks = [RANDOM.getrandbits(64) for _ in range(60)]
    marks += [m ^ sum(1 << b for b in RANDOM.sample(range(64), k)) for m in marks for k in (2, 3, 4)]
    marks = np.array(marks, dtype=np.uint64)
    near = np.unpackbits(simhash.within_radius(simhash.bit_planes(marks), marks, 3).view(np.uint8), axis=1, bitorder="little")
    assert (near[:, :len(marks)] == (np.bitwise_count(marks[:, None] ^ marks[None]) <= 3)).all()
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert found[5]["component_id"] == 4 and found[2]["fingerprint"] == 0 and found[2]["component_id"] == 0
    assert simhash.near_duplicates(docs).count() == docs.count()
    assert simhash.near_duplicates(empty).count() == 0


def test_stages_tell_texts_apart_without_unique_ids(spark):
    one, two, three, four = ("\n".join(sentence(12) for _ in range(8)) for _ in range(4))
    rows = [(None, one), (None, two), (7, three), (7, four), (7, four), (8, three), (None, four), (7, "Too short.")]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert Counter((r["doc_id"], r["text"]) for r in left) == Counter({(None, one), (None, two), (7, three), (7, four), (7, "Too short.")})
    passed = corpus_pipeline.apply_quality_rules(spark, docs, "").collect()
    assert Counter((r["doc_id"], r["text"]) for r in passed) == Counter(rows[:-1])


def test_components_of_a_long_chain(spark):
    links = spark.range(200).selectExpr("id * 7 % 1009 as a", "(id + 1) * 7 % 1009 as b")
    rows = components.connected_components(links).collect()
    assert len(rows) == 201 and {r["component"] for r in rows} == {0}


def test_token_counts_equal_the_model(docs, empty):
    import sentencepiece
    spm = sentencepiece.SentencePieceProcessor(model_file=model("piece_bpe_32k.model"))
    for r in token_counts.count_tokens(docs, model("piece_bpe_32k.model"), table_size=50).collect():
        text = (PASSAGE if r["doc_id"] is None else TEXTS[r["doc_id"]]) or ""
        assert (r["n_bytes"], r["n_tokens"]) == (len(text.encode()), len(spm.encode(text))), r["doc_id"]
    assert token_counts.count_tokens(empty, model("piece_bpe_32k.model")).count() == 0


def test_token_ids_of_texts_survive_a_full_memory(monkeypatch):
    from tokenizers import Tokenizer
    path = model("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    monkeypatch.setattr(packing, "CACHED_WORDS", 300)
    tables.worker_memory("another operator")
    odd = ["a|b | || c", "|", "it's we'll 'tis 12ab ́x é |́", "  x y ​", "ÀÉ ŒUVRE ı İ ß"]
    for texts in (TEXTS, odd, TEXTS[::-1], odd):
        wanted = [np.array(plain.encode(t or "", add_special_tokens=False).ids, dtype="<u4").tobytes() for t in texts]
        assert packing.token_bytes(texts, path) == wanted
        assert sum(map(len, tables.worker_memory("packing")[path])) < 2 * len(set(" ".join(t or "" for t in TEXTS + odd).split()))


def test_pipeline_stages_keep_the_users_columns(spark, docs):
    table = docs.withColumn("n_chars", F.length("text").cast("long")).withColumn("_key", F.lit("own")).withColumn("removed", F.lit(7))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, table, "")
        assert found.schema.names == table.schema.names, name
        assert {(r["kept"], r["_key"], r["removed"]) for r in found.collect()} <= {("mine", "own", 7), (None, "own", 7)}, name
        assert stage(spark, table.limit(0), "").count() == 0, name
