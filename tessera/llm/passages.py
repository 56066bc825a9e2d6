"""Remove passages of text that an earlier document already holds.

The method is recompression: rounds name pairs of neighbouring symbols, where the pair's
two halves come from two classes, so that equal passages are cut into equal symbols
whatever surrounds them. A name is a hash of what it stands for, so all tasks agree on it
without a table of names. Words of one run share a name and never form a pair.

1. Two rounds cut every text into symbols of one to four words. In every window the symbol
   edge whose surrounding words hash lowest becomes an anchor. Windows with equal words
   have equal anchors, and a text has about one anchor for five words.
2. Texts that repeat an earlier one as a whole are set aside. Spark groups the others' anchors. Those found in one document only are dropped; that removes
   nearly all text that is not repeated.
3. The windows around the remaining anchors are compared in full, by 96-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.words import column_bytes, mix, sequences, slices, split_words
from tessera.sources.tables import read_table

#: Words on the two sides of a symbol edge that decide whether it is one, and its hash.
ANCHOR_WORDS = 6
#: Marks a text that repeats an earlier one as a whole.
WHOLE = -1
_ANCHORS = "key long, doc long, tag int, at int"
_WINDOWS = "key long, more int, doc long, tag int, at int"
_CUT = "text string, n_words long, n_removed long"


def symbol_edges(names: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """Mark the words at which a symbol begins after two rounds of naming pairs.

    Whether word p begins a symbol depends on the words p-2 to p+1 alone, and at least one
    of any four neighbouring words does. Pairs never cross from one text to the next.
    """
    at, symbols = np.arange(len(names)), names
    for level in range(2):
        left = (mix(symbols + np.uint64(level)) & np.uint64(1)).astype(bool)
        pair = np.zeros(len(symbols), bool)
        pair[:-1] = left[:-1] & ~left[1:] & (text_of[at[:-1]] == text_of[at[1:]])
        named = symbols.copy()
        named[:-1][pair[:-1]] = sequences(symbols, 2, seed=level)[pair[:-1]]
        begins = np.ones(len(symbols), bool)
        begins[1:] = ~pair[:-1]
        at, symbols = at[begins], named[begins]
    edges = np.zeros(len(names), bool)
    edges[at] = True
    return edges


def anchors(names: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a batch of texts: text index, word index in the text, and hash.

    An anchor stands two words before a symbol edge and names ``ANCHOR_WORDS`` words. Every
    window holds at least one, chosen by the window's own words alone.
    """
    text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
    reach = window - ANCHOR_WORDS + 1
    count = len(names) - window + 1
    if count <= 0:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    keys = sequences(names, ANCHOR_WORDS)
    worth = np.full(len(keys), np.iinfo(np.uint64).max, np.uint64)
    edge = symbol_edges(names, text_of)[2:2 + len(keys)]
    worth[edge] = mix(keys[edge])
    whole = text_of[:count] == text_of[window - 1:]
    least = worth[:count].copy()
    for k in range(1, reach):
        np.minimum(least, worth[k:k + count], out=least)
    chosen = np.zeros(len(keys), bool)
    for k in range(reach):
        chosen[k:k + count] |= whole & (worth[k:k + count] == least)
    at = np.flatnonzero(chosen)
    return text_of[at], at - first[text_of[at]], keys[at]


def _anchor_rows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.and_(pc.is_null(batch["at"]), pc.is_valid(batch["doc"])))
            for row, to in slices(batch["text"]):
                part = batch.slice(row, to - row)
                words = split_words(part["text"])
                text, at, keys = anchors(words.names, words.first, window)
                take = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), part["doc"].take(take), part["tag"].take(take),
                     pa.array(at.astype(np.int32))], ["key", "doc", "tag", "at"])
    return run


def _window_rows(window: int):
    reach = window - ANCHOR_WORDS + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, to in slices(batch["text"]):
                part = batch.slice(row, to - row)
                words = split_words(part["text"])
                marks = part["at"]
                text = np.repeat(np.arange(len(part)), marks.value_lengths().fill_null(0).to_numpy())
                begin = words.first[text] + marks.flatten().to_numpy()
                near = np.zeros(len(words.names), bool)
                for k in range(reach):
                    near[np.maximum(begin - k, words.first[text])] = True
                text_of = np.repeat(np.arange(len(part)), np.diff(words.first))
                count = max(0, len(near) - window + 1)
                at = np.flatnonzero(near[:count] & (text_of[:count] == text_of[window - 1:]) if count else near[:0])
                keys, more = (sequences(words.names, window, seed)[at] for seed in (1, 2))
                take = pa.array(text_of[at])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array((more >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                     part["doc"].take(take), part["tag"].take(take),
                     pa.array((at - words.first[text_of[at]]).astype(np.int32))], ["key", "more", "doc", "tag", "at"])
    return run


def _cut(window: int):
    """Cut the words of the windows that begin at given words out of each text."""
    def cut_part(text: pa.Array, marks: pa.Array) -> pa.Array:
        words, data = split_words(text), column_bytes(text)[0]
        out, totals, removed = [], np.diff(words.first), np.zeros(len(text), np.int64)
        for i, (value, at) in enumerate(zip(text.to_pylist(), marks)):
            if not at.is_valid or not len(at):
                out.append(value)
                continue
            begin, end = words.first[i], words.first[i + 1]
            change = np.zeros(end - begin + 1, np.int64)
            starts = at.values.to_numpy()
            if starts[0] == WHOLE:
                starts = np.arange(max(0, end - begin - window + 1))
            np.add.at(change, starts, 1)
            np.add.at(change, np.minimum(starts + window, end - begin), -1)
            gone = np.cumsum(change[:-1]) > 0
            removed[i] = gone.sum()
            edge = begin + np.flatnonzero(np.diff(np.concatenate(([True], gone, [True])).astype(np.int8)))
            out.append(b"\n".join(data[words.starts[a]:words.ends[b - 1]].tobytes()
                                  for a, b in zip(edge[::2], edge[1::2])))
        return pa.StructArray.from_arrays([pa.array(out, pa.binary()).cast(pa.string()), pa.array(totals), pa.array(removed)],
                                          ["text", "n_words", "n_removed"])

    def cut(text: pa.Array, marks: pa.Array) -> pa.Array:
        text = text.cast(pa.large_binary())
        parts = [cut_part(text.slice(row, to - row), marks.slice(row, to - row)) for row, to in slices(text)]
        return pa.concat_arrays(parts or [cut_part(text, marks)])
    return cut


def _shared(rows: DataFrame, key: list[str], kept: str) -> DataFrame:
    """Rows kept by a condition on the smallest and largest document of their key, as lists per document."""
    same = Window.partitionBy(*key)
    rows = rows.withColumns({"low": F.min("doc").over(same), "high": F.max("doc").over(same)}).filter(kept)
    return rows.groupBy("doc", "tag").agg(F.collect_list("at").alias("at"))


def _copies(keyed: DataFrame) -> DataFrame:
    """Texts equal to an earlier document's, with ``WHOLE`` as their only mark."""
    same = Window.partitionBy("a", "b")
    return keyed.filter("doc_id is not null and text is not null") \
        .select(F.col("doc_id").cast("long").alias("doc"), F.col("_tag").alias("tag"), F.xxhash64("text").alias("a"),
                F.xxhash64("text", F.lit(1)).alias("b")) \
        .withColumn("low", F.min("doc").over(same)).filter("doc > low").select("doc", "tag").distinct() \
        .withColumn("at", F.array(F.lit(WHOLE)))


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every word covered by a window of words that also starts in an earlier document.

    ``docs`` needs ``doc_id`` and ``text``; a smaller ``doc_id`` is earlier. All columns
    return, with ``text`` cut and the counts ``n_words`` and ``n_removed`` of the uncut text
    added (columns of these names are replaced). What remains of a text keeps its own white
    space; a cut leaves a line break. Windows are judged on the texts as given.

    A null text has no words and stays null. Rows without a ``doc_id`` are neither cut nor
    a source of repeats. Rows that share a ``doc_id`` are the same age: they are compared
    with earlier documents, not with each other.
    """
    if window < ANCHOR_WORDS + 3:
        raise ValueError(f"window must be at least {ANCHOR_WORDS + 3} words")
    docs = docs.drop("n_words", "n_removed")
    keyed = docs.withColumn("_tag", F.hash("text"))

    def marked(marks: DataFrame) -> DataFrame:
        """Texts beside their marks. Always the same left join, so that Spark shuffles the texts once."""
        marks = marks.select(F.col("doc").alias("_d"), F.col("tag").alias("_t"), "at")
        return keyed.join(marks, (F.col("doc_id") == F.col("_d")) & (F.col("_tag") == F.col("_t")), "left").drop("_d", "_t")

    others = [F.struct(*(c for c in docs.columns if c not in ("doc_id", "text"))).alias("others")] if len(docs.columns) > 2 else []

    def texts(marks: DataFrame) -> DataFrame:
        """Marked texts for a task. The other columns come along: without them Spark would shuffle the texts once more."""
        return marked(marks).select(F.col("doc_id").cast("long").alias("doc"), F.col("_tag").alias("tag"),
                                    F.col("text").cast("binary").alias("text"), "at", *others)

    copies = _copies(keyed)
    marks = _shared(texts(copies).mapInArrow(_anchor_rows(window), _ANCHORS), ["key"], "low < high")
    covered = _shared(texts(marks).mapInArrow(_window_rows(window), _WINDOWS), ["key", "more"], "doc > low")
    covered = covered.unionByName(copies)
    cut = F.arrow_udf(_cut(window), _CUT)(F.col("text"), F.col("at"))
    kept = [F.col("_cut.text").alias(c) if c == "text" else F.col(c) for c in docs.columns]
    return marked(covered).withColumn("_cut", cut).select(*kept, "_cut.n_words", "_cut.n_removed")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document as repeats of 13 words, and a digest of the rest.

    The digest is the SHA-256 of the kept words joined by single spaces.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.btrim(kept).cast("binary"), 256).alias("kept_sha256"))
