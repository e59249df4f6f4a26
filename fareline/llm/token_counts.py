"""Token counts of whole texts for a SentencePiece model, without a shuffle of words.

The text is cut where no piece of the model can join, so its token count is
the sum over pre-tokens.  The lengths of frequent pre-tokens are looked up in a
table of bounded size that every task gets; each worker encodes the others and
remembers them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.tables import for_python

# A run of blanks with the word after it, or a line end.
PRE_TOKEN = re.compile(" *[^ \n]+|\n| +")
# Longer pre-tokens are encoded when met and never stored, which bounds the tables.
LONGEST = 64
CACHED = 1 << 18
_MODELS: dict[str, object] = {}
_LENGTHS: dict[str, dict[str, int]] = {}


def pre_tokens(text: str) -> list[str]:
    """Pre-tokens of ``text``, after the blank that the model puts in front."""
    return PRE_TOKEN.findall(" " + text.replace("▁", " ")) if text else []


def encoded_lengths(parts: list[str], model_path: str) -> list[int]:
    """Tokens of each pre-token.  The model adds a blank in front of what it
    encodes, so one blank is left out; a pre-token without any follows a line
    end, and is encoded with that, which adds two tokens."""
    if model_path not in _MODELS:
        import sentencepiece
        _MODELS[model_path] = sentencepiece.SentencePieceProcessor(model_file=model_path)
    model = _MODELS[model_path]
    ids = model.encode([p[1:] if p[0] == " " else "\n" + p for p in parts], num_threads=1)
    # A lone blank is encoded as an empty text, for which the model gives nothing.
    return [1 if p in (" ", "\n") else len(x) if p[0] == " " else len(x) - 2 for p, x in zip(parts, ids)]


def frequent_pre_tokens(docs: DataFrame, size: int, sample_texts: int = 2000, text_col: str = "text") -> list[str]:
    """Up to ``size`` pre-tokens that are frequent in about ``sample_texts`` random
    texts.  Each of these passes on its 1,000 most frequent at most, so what reaches
    the driver is bounded at any size of the corpus, and nothing is shuffled."""
    def top(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [pair for text in batch["text"] for pair in Counter(pre_tokens(text or "")).most_common(1000)]
            yield pd.DataFrame([(p, n) for p, n in found if len(p) <= LONGEST], columns=["part", "n"])

    chosen = docs.select(F.col(text_col).alias("text")).sample(min(1.0, sample_texts / max(1, docs.count())), seed=1)
    counts: Counter[str] = Counter()
    for part, n in for_python(chosen, "text").mapInPandas(top, "part string, n long").collect():
        counts[part] += n
    return [p for p, n in counts.most_common(size) if n > 1]


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096, table_size: int = 1 << 15) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` per row of ``docs``.

    Counts equal those of the model on the whole text without begin and end
    tokens.  ``table_size`` bounds the broadcast table; it and the sample that fills
    the table change only speed.
    Null and empty texts have no bytes and no tokens.  Repeated rows each return
    a row, an empty table none; other columns are ignored."""
    frequent = frequent_pre_tokens(docs, table_size)
    shared = docs.sparkSession.sparkContext.broadcast(
        dict(zip(frequent, encoded_lengths(frequent, model_path))) if frequent else {})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        common, own = shared.value, _LENGTHS.setdefault(model_path, {})
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            split = [pre_tokens(t) for t in texts]
            missing = {p for parts in split for p in parts if p not in common and p not in own}
            if len(own) + len(missing) > CACHED:
                own.clear()
                missing = {p for parts in split for p in parts if p not in common}
            missing = list(missing)
            own.update(zip(missing, encoded_lengths(missing, model_path)) if missing else ())
            counts = [sum(common[p] if p in common else own[p] for p in parts) for parts in split]
            for p in missing:
                if len(p) > LONGEST:
                    del own[p]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": [len(t.encode("utf-8", "replace")) for t in texts],
                                "n_tokens": counts, "over_limit": [n > limit for n in counts]})

    rows = for_python(docs, F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInPandas(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
