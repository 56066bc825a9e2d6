"""Infer the languages a text is written in, and their shares.

A language is a distribution over byte trigrams. A text is a mixture of languages, whose
proportions expectation-maximisation estimates from the likelihoods of its trigrams. The set
of languages is the one of highest likelihood less a penalty for each member. One more
component, equally likely to emit any trigram, takes up text in none of the languages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import column_bytes, slices
from tessera.sources.tables import read_table

#: Trigrams are counted by a 16-bit hash.
SIZE = 1 << 16
#: Labelled texts a language is learnt from, at most; a documented bound on training alone.
MAX_EXAMPLES = 4_000
UNDETERMINED = "und"
_ROUNDS, _SETTLED = 100, 1e-3
_GUESS = "lang_pred string, score double, known double"

#: Bytes of ASCII letters and of multi-byte characters stand for themselves, all others for a space.
_LETTERS = np.where([chr(b).isalpha() and b < 128 or b >= 128 for b in range(256)], np.arange(256), 32).astype(np.uint32)


def trigrams(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed byte trigrams of each text, and how often each occurs; runs of spaces are left out."""
    data, offsets = column_bytes(column)
    for begin, end in zip(offsets[:-1], offsets[1:]):
        text = np.full(end - begin + 2, 32, np.uint32)
        text[1:-1] = _LETTERS[data[begin:end]]
        code = text[:-2] | text[1:-1] << np.uint32(8) | text[2:] << np.uint32(16)
        code = code[(text[1:-1] != 32) | (text[:-2] != text[2:])]
        counts = np.bincount((code * np.uint32(0x9E3779B1)) >> np.uint32(16), minlength=SIZE)
        found = np.flatnonzero(counts)
        yield found, counts[found]


def _count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, (found, counts) in zip(batch["lang"].to_pylist(), trigrams(batch["text"])):
            totals.setdefault(lang, np.zeros(SIZE, np.int64))[found] += counts
    for lang, counts in totals.items():
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found),
                                          pa.array(counts[found])], ["lang", "gram", "n"])


def mixture(chances: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Proportions of the components (rows of ``chances``) in a text, and its log-likelihood."""
    shares = np.full(len(chances), 1 / len(chances))
    total = counts.sum()
    for _ in range(_ROUNDS if len(chances) > 1 else 0):
        joint = shares[:, None] * chances
        new = joint @ (counts / joint.sum(0)) / total
        change = np.abs(new - shares).max()
        shares = new
        if change < _SETTLED:
            break
    return shares, float(counts @ np.log(shares @ chances))


class LanguageModel:
    """Trigram distributions of the known languages."""

    def __init__(self, names: list[str], counts: np.ndarray):
        chances = (counts + 0.5) / (counts.sum(1, keepdims=True) + 0.5 * SIZE)
        self.names = names
        self.chances = np.vstack((chances, np.full(SIZE, 1 / SIZE)))

    def guess(self, found: np.ndarray, counts: np.ndarray) -> tuple[str, float, float]:
        """Main language of a text, a score for it from 0 to 1, and the share of known languages."""
        chances = self.chances[:, found]
        counts = counts / 3  # a trigram repeats two thirds of its neighbour
        unknown = len(self.names)
        alone = np.log(chances) @ counts
        shares, _ = mixture(chances, counts)
        order = [int(np.argmax(alone)), *(int(k) for k in np.argsort(-shares, kind="stable"))]
        order = list(dict.fromkeys(order))
        penalty = np.log(counts.sum() + 1) + 1
        chosen, best, parts = order[:1], alone[order[0]], np.ones(1)
        for k in order[1:]:
            if shares[k] < 0.02:
                continue
            now, likelihood = mixture(chances[[*chosen, k]], counts)
            if likelihood - penalty > best:
                chosen, best, parts = [*chosen, k], likelihood, now
        share = dict(zip(chosen, parts))
        known = {k: v for k, v in share.items() if k != unknown} or {int(np.argmax(alone[:unknown])): 0.0}
        top = max(known, key=lambda k: (known[k], -k))
        odds = np.exp(np.minimum(0, alone[:unknown] - alone[top]))
        score = known[top] if len(chosen) > 1 else known[top] / odds.sum()
        return self.names[top], float(np.clip(score, 0, 1)), 1.0 - float(share.get(unknown, 0.0))


def learn_languages(texts: DataFrame, max_examples: int = MAX_EXAMPLES) -> LanguageModel | None:
    """Learn from rows with ``text`` and ``lang``, at most about ``max_examples`` a language.

    Which texts are taken depends on their hashes alone. Rows without text or language are
    left out; if none remains, there is no model.
    """
    texts = texts.select("text", "lang").filter("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in texts.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return None
    part = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, max_examples / n))))
    taken = texts.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.element_at(part, F.col("lang")) * (1 << 20))
    rows = taken.select("lang", F.lower("text").cast("binary").alias("text")) \
        .mapInArrow(_count_rows, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rows = rows.toPandas()
    names = sorted(sizes)
    counts = np.zeros((len(names), SIZE))
    np.add.at(counts, (np.searchsorted(names, rows["lang"].to_numpy(str)), rows["gram"].to_numpy(int)),
              rows["n"].to_numpy(float))
    return LanguageModel(names, counts)


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``known`` to rows with a ``text``.

    ``lang_pred`` is the language with the largest share, ``score`` rates it from 0 to 1, and
    ``known`` is the share of text in any known language. Texts that are null or hold no letter
    get ``und`` with a score and share of 0, and so do all texts without a model. Columns of the
    same names are replaced. An empty table gives no rows.
    """
    def guess(text: pa.Array) -> pa.Array:
        rows = []
        for row, to in slices(text):
            for found, counts in trigrams(text.slice(row, to - row)):
                rows.append(model.guess(found, counts) if len(found) else (UNDETERMINED, 0.0, 0.0))
        return pa.array([dict(zip(("lang_pred", "score", "known"), r)) for r in rows],
                        pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("known", pa.float64())]))

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    worded = F.when(letters, F.lower("text")).otherwise("").cast("binary")
    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "known")]
    if model is None:
        return docs.select(*kept, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("known"))
    return docs.withColumn("_guess", F.arrow_udf(guess, _GUESS)(worded)).select(*kept, "_guess.*")


def held_out(parts: int, part: int):
    """Mark the documents kept out of training: a fixed share by the checksum of ``doc_id``."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts)) == part, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by models learnt from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out(3, 1).alias("held_out"))
    model = learn_languages(docs.filter("not held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score", "known")
