"""Score texts for toxicity by their nearest labelled examples.

Texts are vectors over all terms of the examples. A term weighs its TF-IDF times what it tells
about the label: little for a word as common under both labels, never nothing. The exact
nearest examples by cosine come from an inverted index. Rare terms are scored from their
postings; for common ones, the highest weight in a block of examples bounds what the block can
add, so only blocks that can change the result are scored in full. Neighbours vote by
similarity, and a monotone curve fitted on the examples turns votes into chances.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.languages import held_out
from tessera.llm.words import SIGNS, slices, split_words
from tessera.session import cut_lineage
from tessera.sources.tables import read_table

#: Labelled examples in the index, at most; a documented bound on training alone.
MAX_EXAMPLES = 20_000
#: What a term tells is taken as if this many more examples held it at the overall rate, and
#: every term weighs at least this much.
PRIOR_EXAMPLES, LEAST_WEIGHT = 5.0, 0.1
NEIGHBOURS, BLOCK = 15, 64
#: Terms whose weights are kept for whole blocks; texts and postings scored at a time.
COMMON, TEXTS, POSTINGS = 512, 256, 1_000_000
#: Columns of the example vectors: the numbers of examples they stand for, and what tells them apart and sorts them.
_SIZES, _ORDER = ["size", "toxic"], ["h0", "h1", "h2", "numbers", "counts"]


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and count of the distinct terms of each text."""
    words = split_words(column, lower=True, between=SIGNS)
    row = np.repeat(np.arange(len(column)), np.diff(words.first))
    order = np.lexsort((words.names, row))
    row, names = row[order], words.names[order]
    new = np.ones(len(names), bool)
    new[1:] = (row[1:] != row[:-1]) | (names[1:] != names[:-1])
    at = np.flatnonzero(new)
    return row[at], names[at].view(np.int64), np.diff(np.append(at, len(names)))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, to in slices(batch["text"]):
            yield batch.slice(first, to - first)


def _example_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _parts(batches):
        row, names, counts = _terms(part["text"])
        ends = pa.array(np.searchsorted(row, np.arange(len(part) + 1)).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [part["label"], part["size"], pa.ListArray.from_arrays(ends, pa.array(names)),
             pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int32)))], ["label", "size", "terms", "counts"])


def _known_terms(known: np.ndarray, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, number in ``known`` and count of the distinct terms of each text that are known."""
    row, names, counts = _terms(column)
    if not len(known):
        return row[:0], names[:0], counts[:0]
    at = np.minimum(np.searchsorted(known, names), len(known) - 1)
    found = known[at] == names
    return row[found], at[found], counts[found]


def _text_counts(known):
    """Number of texts that hold each known term; term -1 stands for all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held = 0, np.zeros(len(known.value), np.int64)
        for part in _parts(batches):
            total += len(part)
            held += np.bincount(_known_terms(known.value, part["text"])[1], minlength=len(held))
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)), pa.array(np.append(held[at], total))], ["term", "n"])
    return run


def label_weights(held: np.ndarray, toxic: np.ndarray, rate: float) -> np.ndarray:
    """How much each term tells about the label.

    ``held`` and ``toxic`` count the examples that hold the term, and those of label 1 among
    them. The weight is the divergence of their rate from the overall ``rate`` of label 1.
    """
    if not 0 < rate < 1:
        return np.full(len(held), LEAST_WEIGHT)
    own = (toxic + PRIOR_EXAMPLES * rate) / (held + PRIOR_EXAMPLES)
    return LEAST_WEIGHT + own * np.log(own / rate) + (1 - own) * np.log((1 - own) / (1 - rate))


def _weigh(weights: np.ndarray, row: np.ndarray, terms: np.ndarray, counts: np.ndarray, number: int) -> np.ndarray:
    """Entries of the unit vectors of ``number`` texts."""
    value = (1 + np.log(counts.astype(np.float32))) * weights[terms]
    return value / np.sqrt(np.bincount(row, value ** 2, number)).astype(np.float32)[row]


def _example_vectors(shared):
    """Weigh the examples' terms, and name the heaviest common terms of each example."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights, common = (shared.value[c] for c in ("known", "weights", "common"))
        column = np.full(len(known), -1)
        column[common] = np.arange(len(common))
        for batch in (batch.slice(i, 1024) for batch in batches for i in range(0, len(batch), 1024)):
            names, counts = batch["terms"], batch["counts"].flatten().to_numpy()
            ends = np.append(0, np.cumsum(names.value_lengths().to_numpy())).astype(np.int32)
            terms = np.searchsorted(known, names.flatten().to_numpy()).astype(np.int32)
            row = np.repeat(np.arange(len(batch)), np.diff(ends))
            value = _weigh(weights, row, terms, counts, len(batch))
            frequent = np.flatnonzero(column[terms] >= 0)
            frequent = frequent[np.lexsort((column[terms[frequent]], -value[frequent], row[frequent]))]
            rank = np.arange(len(frequent)) - np.searchsorted(row[frequent], row[frequent])
            heaviest = np.full((len(batch), 3), -1)
            heaviest[row[frequent[rank < 3]], rank[rank < 3]] = column[terms[frequent[rank < 3]]]
            yield pa.RecordBatch.from_arrays(
                [batch["size"], batch["toxic"], *(pa.array(h.astype(np.int32)) for h in heaviest.T),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(terms)), batch["counts"],
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(value))],
                [*_SIZES, *_ORDER, "weights"])
    return run


def _sorted_vectors(parsed: DataFrame, shared: Broadcast) -> DataFrame:
    """Weighed vectors of the examples, equal ones joined, in the order of the index.

    Terms go by their numbers, and one shuffle serves both to join and to sort."""
    weighed = parsed.withColumn("toxic", F.col("size") * F.col("label")).mapInArrow(
        _example_vectors(shared), "size long, toxic long, h0 int, h1 int, h2 int, numbers array<int>, counts array<int>, weights array<float>")
    return weighed.repartitionByRange(*_ORDER).groupBy(*_ORDER) \
        .agg(*(F.sum(c).alias(c) for c in _SIZES), F.first("weights").alias("weights")) \
        .orderBy(*_ORDER).select(*_SIZES, "numbers", "weights")


class ExampleIndex:
    """Block-max inverted index over the distinct vectors of labelled examples.

    The vectors are flat arrays: ``terms`` and ``values`` of all entries, and the ``ends`` of
    the vectors in them. ``size`` and ``toxic`` count the examples of each vector. Vectors that
    stand together should share their heaviest ``common`` terms, which keeps block bounds tight.
    """

    def __init__(self, weights: np.ndarray, common: np.ndarray, ends: np.ndarray, terms: np.ndarray, values: np.ndarray,
                 size: np.ndarray, toxic: np.ndarray):
        number = len(size)
        self.vectors, self.number = (ends, terms, values), number
        self.blocks = max(1, -(-number // BLOCK))
        room = self.blocks * BLOCK
        self.column = np.full(len(weights), -1)
        self.column[common] = np.arange(len(common))
        place = np.repeat(np.arange(number, dtype=np.int32), np.diff(ends))
        column = self.column[terms]
        dense = np.zeros((room, len(common)), np.float32)
        dense[place[column >= 0], column[column >= 0]] = values[column >= 0]
        self.dense = dense.reshape(self.blocks, BLOCK, len(common))
        self.highest = self.dense.max(1)
        rare = np.flatnonzero(column < 0)
        rare = rare[np.argsort(terms[rare], kind="stable")]
        self.at, self.value = place[rare], values[rare]
        self.first = np.searchsorted(terms[rare], np.arange(len(weights) + 1))
        self.size, self.toxic = np.zeros(room), np.zeros(room)
        self.size[:number], self.toxic[:number] = size, toxic
        self.base = toxic.sum() / max(size.sum(), 1)

    def nearest(self, row: np.ndarray, terms: np.ndarray, value: np.ndarray, number: int,
                k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The k example vectors of highest cosine above 0 for each text, and their cosines.

        Texts are given as the row, term and weight of each entry of their unit vectors. Cosines
        are rounded to 5 places; ties go to the first. Missing neighbours have cosine 0.
        """
        found, near = np.zeros((number, k), int), np.zeros((number, k))
        first = np.searchsorted(row, np.arange(number + 1))
        for low in range(0, number, TEXTS):
            high = min(low + TEXTS, number)
            part = slice(first[low], first[high])
            text, example, cosine = self._best(row[part] - low, terms[part], value[part], high - low, k)
            order = np.lexsort((example, -cosine, text))
            text, example, cosine = text[order], example[order], cosine[order]
            rank = np.arange(len(text)) - np.searchsorted(text, text)
            kept = rank < k
            found[low + text[kept], rank[kept]] = example[kept]
            near[low + text[kept], rank[kept]] = cosine[kept]
        return found, near

    def _rare_scores(self, row: np.ndarray, terms: np.ndarray, value: np.ndarray, number: int) -> np.ndarray:
        """What the rare terms add to the cosine of each text and example, from about ``POSTINGS`` postings at a time."""
        room = self.blocks * BLOCK
        scores = np.empty((number, room))
        begin = self.first[terms]
        length = self.first[terms + 1] - begin
        first = np.searchsorted(row, np.arange(number + 1))
        work = np.append(0, np.cumsum(length))[first]
        low = 0
        while low < number:
            high = min(max(low + 1, int(np.searchsorted(work, work[low] + POSTINGS, "right")) - 1), number)
            part = slice(first[low], first[high])
            times = length[part]
            posting = np.arange(times.sum()) + np.repeat(begin[part] - np.cumsum(times) + times, times)
            cell = np.repeat((row[part] - low).astype(int) * room, times) + self.at[posting]
            scores[low:high] = np.bincount(cell, np.repeat(value[part], times) * self.value[posting],
                                           (high - low) * room).reshape(-1, room)
            low = high
        return scores

    def _best(self, row: np.ndarray, terms: np.ndarray, value: np.ndarray, number: int,
              k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, example and cosine of all pairs that may be among the k best of a text."""
        column, room = self.column[terms], self.blocks * BLOCK
        common, rare = column >= 0, column < 0
        query = np.zeros((number, self.dense.shape[2]), np.float32)
        query[row[common], column[common]] = value[common]
        scores = self._rare_scores(row[rare], terms[rare], value[rare], number)
        scores = scores.reshape(number, self.blocks, BLOCK)
        top = scores.max(2)  # best known score in each block; the k-th best of these is a floor
        bounds = top + query @ self.highest.T + 1e-5
        floor = np.zeros(number)
        order = np.argsort(-bounds.max(0), kind="stable")
        for start in range(0, self.blocks, 16):
            if self.blocks >= k:
                floor = np.partition(top, -k, axis=1)[:, -k]
            for block in order[start:start + 16]:
                open_ = np.flatnonzero(bounds[:, block] >= floor)
                if len(open_):
                    scores[open_, block] += query[open_] @ self.dense[block].T
                    top[open_, block] = scores[open_, block].max(1)
        if self.blocks >= k:
            floor = np.partition(top, -k, axis=1)[:, -k]
        scores = scores.reshape(number, room)
        text, example = np.nonzero(scores >= np.maximum(floor - 1e-5, 1e-5)[:, None])
        return text, example, np.round(scores[text, example], 5)

    def votes(self, found: np.ndarray, near: np.ndarray, without: np.ndarray | None = None) -> np.ndarray:
        """Share of toxic examples near each text, weighted by similarity; one example of a vector may be left out.

        Texts without neighbours get -1.
        """
        size, toxic = self.size[found], self.toxic[found]
        if without is not None:
            own = found == without[:, None]
            toxic = np.where(own, toxic * (size - 1) / np.maximum(size, 1), toxic)
            size = size - own
        weight = near ** 4
        return np.where(near[:, 0] > 0, ((weight * toxic).sum(1) + self.base) / ((weight * size).sum(1) + 1), -1.0)

    def left_out_votes(self, places: np.ndarray) -> np.ndarray:
        """Votes about examples of the index, each from all the others."""
        ends, terms, values = self.vectors
        length = ends[places + 1] - ends[places]
        entry = np.arange(length.sum()) + np.repeat(ends[places] - np.cumsum(length) + length, length)
        row = np.repeat(np.arange(len(places)), length)
        return self.votes(*self.nearest(row, terms[entry], values[entry], len(places)), without=places)

    def evidence(self, found: np.ndarray, near: np.ndarray, most: int = 3) -> pa.Array:
        """The nearest example vectors: cosine, number of examples and how many are toxic."""
        held = near[:, :most] > 0
        at = found[:, :most][held]
        rows = pa.StructArray.from_arrays([pa.array(near[:, :most][held]), pa.array(self.size[at].astype(np.int32)),
                                           pa.array(self.toxic[at].astype(np.int32))], ["cosine", "examples", "toxic"])
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(held.sum(1))).astype(np.int32)), rows)


def rising_curve(votes: np.ndarray, size: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of label 1 as a rising step curve of votes: where each step starts, and its chance."""
    steps: list[list[float]] = []
    for i in np.argsort(votes, kind="stable"):
        steps.append([votes[i], size[i], toxic[i]])
        while len(steps) > 1 and steps[-2][2] * steps[-1][1] >= steps[-1][2] * steps[-2][1]:
            last = steps.pop()
            steps[-1][1] += last[1]
            steps[-1][2] += last[2]
    if not steps:
        return np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return np.array([s[0] for s in steps]), np.array([s[2] / s[1] for s in steps])


def _index(shared) -> ExampleIndex:
    """Index over the broadcast arrays; a Python process builds it once and keeps it beside them."""
    arrays = shared.value
    if "index" not in arrays:
        arrays["index"] = ExampleIndex(*(arrays[c] for c in ("weights", "common", "ends", "terms", "values", "size", "toxic")))
    return arrays["index"]


def _left_out_rows(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 1024):
                places = batch["id"].slice(i, 1024)
                votes = _index(shared).left_out_votes(places.to_numpy())
                yield pa.RecordBatch.from_arrays([places, pa.array(votes)], ["id", "vote"])
    return run


def _score_rows(shared, curve):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, known, weights = _index(shared), shared.value["known"], shared.value["weights"]
        starts, chances = curve
        for part in (batch.slice(i, TEXTS) for batch in batches for i in range(0, len(batch), TEXTS)):
            entries = []
            for first, to in slices(part["text"]):
                row, terms, counts = _known_terms(known, part["text"].slice(first, to - first))
                entries.append((row + first, terms, counts))
            row, terms, counts = (np.concatenate(column) for column in zip(*entries))
            near = index.nearest(row, terms, _weigh(weights, row, terms, counts, len(part)), len(part))
            step = np.searchsorted(starts, index.votes(*near), "right") - 1
            names = [c for c in part.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*(part[c] for c in names), pa.array(chances[np.maximum(step, 0)]),
                                              index.evidence(*near)], [*names, "score", "evidence"])
    return run


def learn_examples(spark: SparkSession, texts: DataFrame, examples: DataFrame) -> tuple[Broadcast, tuple[np.ndarray, np.ndarray]]:
    """Broadcast arrays of the examples' weighed vectors, and the curve that turns votes into chances.

    ``examples`` has ``text``, ``label`` and ``size``, the number of equal examples; ``texts``
    are those that term weights come from. Spark counts and weighs the terms, joins equal
    vectors, sorts them and collects the votes of left-out examples. The driver only sorts terms and
    votes and passes on flat arrays, whose size the number of examples bounds.
    """
    context = spark.sparkContext
    parsed = cut_lineage(spark, examples.mapInArrow(
        _example_rows, "label int, size long, terms array<long>, counts array<int>"), "toxicity-examples")
    number, positive = parsed.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    told = parsed.select("label", F.explode("terms").alias("term")).groupBy("term") \
        .agg(F.count("*").alias("held"), F.sum("label").alias("toxic")).toArrow().sort_by("term")
    known, held, toxic = (told[c].to_numpy() for c in ("term", "held", "toxic"))

    counts = texts.mapInArrow(_text_counts(context.broadcast(known)), "term long, n long") \
        .groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    at, n = counts["term"].to_numpy(), counts["n"].to_numpy()
    seen = np.zeros(len(known))
    seen[at[at >= 0]] = n[at >= 0]
    weights = (np.log((1 + n[at < 0].sum()) / (1 + seen)) + 1) * label_weights(held, toxic, positive / max(number, 1))
    arrays = {"known": known, "weights": weights.astype(np.float32), "common": np.argsort(-held, kind="stable")[:COMMON]}

    vectors = _sorted_vectors(parsed, context.broadcast(arrays)).toArrow()
    lengths = [chunk.value_lengths().to_numpy() for chunk in vectors["numbers"].chunks]
    arrays |= {"ends": np.cumsum(np.concatenate([[0], *lengths]), dtype=np.int64),
               "terms": pc.list_flatten(vectors["numbers"]).to_numpy(), "values": pc.list_flatten(vectors["weights"]).to_numpy(),
               "size": vectors["size"].to_numpy().astype(float), "toxic": vectors["toxic"].to_numpy().astype(float)}
    del vectors
    shared = context.broadcast(arrays)
    size, toxic = arrays["size"], arrays["toxic"]
    votes = spark.range(0, len(size), 1, -(-len(size) // 1024) or 1) \
        .mapInArrow(_left_out_rows(shared), "id long, vote double").toArrow().sort_by("id")
    return shared, rising_curve(votes["vote"].to_numpy(), size, toxic)


def score_toxicity(spark: SparkSession, docs: DataFrame, examples: DataFrame,
                   max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """Chance from 0 to 1 that each text is toxic: column ``score``, with its ``evidence``.

    ``docs`` needs ``text``; its other columns return. ``examples`` has ``text`` and ``label``
    (1 toxic, 0 not); at most about ``max_examples`` are used, taken by their hashes. Term
    weights come from all of ``docs``. Null texts count as empty. A text that shares no term
    with any example gets the rate of toxic examples among those alike; without examples of
    both labels, all texts get the overall rate.
    """
    examples = examples.select(F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int").alias("label")) \
        .filter("label in (0, 1)")
    total = examples.count()
    part = int(min(1.0, max_examples / max(total, 1)) * (1 << 20))
    taken = examples.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < part) \
        .groupBy("text", "label").agg(F.count("*").alias("size")).withColumn("text", F.col("text").cast("binary"))
    kept = docs.drop("text", "score", "evidence")
    texts = docs.select(*kept.columns, F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    shared, curve = learn_examples(spark, texts.select("text"), taken)
    schema = "".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}, " for f in kept.schema)
    return texts.mapInArrow(_score_rows(shared, curve),
                            schema + "score double, evidence array<struct<cosine:double, examples:int, toxic:int>>")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", held_out(4, 2).alias("held_out"))
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label")).filter("label is not null")
    examples = docs.filter("not held_out").join(labels, "doc_id").select("text", "label")
    return score_toxicity(spark, docs, examples).select(
        "doc_id", "held_out", "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"), "evidence")
