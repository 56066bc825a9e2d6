"""Pack documents into fixed-length token sequences with a grouping genetic algorithm.

Documents are encoded and cut into pieces; the pieces of a stretch of documents are packed
together. A solution is a list of sequences. Crossover takes well-filled sequences of one
parent whole, takes the pieces they hold out of the other parent by dissolving the sequences
that held them, and puts the displaced pieces back where they fit best.

Several islands evolve each stretch from different beginnings, and after each epoch every
island passes its best solution to the next. Stretches whose solution meets the lower bound,
the tokens divided by the length, are finished and leave early. At last the pieces of all
badly filled sequences are packed once more, with those of the stretches around.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tokens import Encoder, default_vocabulary
from tessera.session import cut_lineage
from tessera.sources.tables import read_table

#: Pieces packed together, islands for each such stretch, epochs between which the islands
#: exchange their best solution, and the offspring of each epoch.
STRETCH, ISLANDS, EPOCHS, OFFSPRING = 4096, 2, 2, 6
#: Sequences filled below this part are packed again across stretches.
WELL_FILLED = 0.98
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, stretch long, item int"


def best_fit(sizes: np.ndarray, items: np.ndarray, room: int, bins: list[list[int]] | None = None) -> list[list[int]]:
    """Put items, largest first, where they leave the least room; ``bins`` is extended."""
    bins = [] if bins is None else bins
    open_bins: dict[int, list[int]] = {}
    rooms = 0  # bit r is set if some bin has room r
    for b, held in enumerate(bins):
        left = room - int(sizes[held].sum())
        open_bins.setdefault(left, []).append(b)
        rooms |= 1 << left
    for item in items[np.argsort(-sizes[items], kind="stable")].tolist():
        size = int(sizes[item])
        fits = rooms >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1
            b = open_bins[left].pop()
            if not open_bins[left]:
                rooms ^= 1 << left
        else:
            left, b = room, len(bins)
            bins.append([])
        bins[b].append(item)
        open_bins.setdefault(left - size, []).append(b)
        rooms |= 1 << left - size
    return bins


def _fill(sizes: np.ndarray, bins: list[list[int]], room: int) -> np.ndarray:
    return np.bincount(np.repeat(np.arange(len(bins)), [len(b) for b in bins]), sizes[np.concatenate(bins)],
                       len(bins)) / room if bins else np.zeros(0)


def crossover(sizes: np.ndarray, first: list[list[int]], second: list[list[int]], room: int,
              rng: np.random.Generator) -> list[list[int]]:
    """Inject well-filled bins of the second solution into the first."""
    fill = _fill(sizes, second, room)
    chosen = np.flatnonzero((fill >= np.median(fill)) & (rng.random(len(fill)) < 0.5))
    held = np.zeros(len(sizes), bool)
    for b in chosen:
        held[second[b]] = True
    kept, displaced = [list(second[b]) for b in chosen], []
    own = _fill(sizes, first, room)
    for b, bin_ in enumerate(first):
        if held[bin_].any() or own[b] < 1 and rng.random() < 0.2:
            displaced += [i for i in bin_ if not held[i]]
        else:
            kept.append(list(bin_))
    return best_fit(sizes, np.array(displaced, int), room, kept)


def evolve(sizes: np.ndarray, room: int, arrived: list[list[list[int]]], seed: int) -> list[list[int]]:
    """Best solution of one island after an epoch: the fewest bins, then the most uneven fill."""
    rng = np.random.default_rng(seed)
    items, bound = np.arange(len(sizes)), -(-int(sizes.sum()) // room)

    def worth(bins: list[list[int]]) -> tuple[int, float]:
        return -len(bins), float((_fill(sizes, bins, room) ** 2).sum())

    people = [*arrived, best_fit(sizes, items, room)]
    while len(people) < 4 and max(map(worth, people))[0] < -bound:
        early = rng.random(len(items)) < 0.3  # some pieces are placed first, in a random share
        people.append(best_fit(sizes, items[~early], room, best_fit(sizes, items[early], room)))
    for _ in range(OFFSPRING):
        people.sort(key=worth, reverse=True)
        if len(people[0]) <= bound:
            break
        a, b = rng.choice(len(people), 2, replace=False)
        people[-1] = crossover(sizes, people[min(a, b)], people[max(a, b)], room, rng)
    return max(people, key=worth)


def _as_bins(places: list[int]) -> list[list[int]]:
    order = np.argsort(places, kind="stable")
    return [b.tolist() for b in np.split(order, np.flatnonzero(np.diff(np.array(places)[order])) + 1)]


def _epoch(room: int, epoch: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                sizes = np.array(row["sizes"], int)
                arrived = [_as_bins(x) for x in (row["places"], row["guest"]) if x]
                bins = evolve(sizes, room, arrived, seed=row["island"] + ISLANDS * epoch)
                places = np.empty(len(sizes), int)
                for b, held in enumerate(bins):
                    places[held] = b
                row |= {"places": places.tolist(), "guest": None, "bins": len(bins)}
            yield pa.RecordBatch.from_pylist(rows, batch.schema)
    return run


def _packed(spark: SparkSession, pieces: DataFrame, room: int) -> DataFrame:
    """Bin of every piece: ``stretch``, ``item`` and ``place``, by islands with migration."""
    lists = pieces.groupBy("stretch").agg(F.array_sort(F.collect_list(F.struct("item", "length"))).alias("p")) \
        .select("stretch", F.col("p.item").alias("items"), F.col("p.length").cast("array<int>").alias("sizes"))
    none = F.lit(None).cast("array<int>")
    islands = lists.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1)))) \
        .withColumns({"places": none, "guest": none, "bins": F.lit(0)})
    bound = F.ceil(F.aggregate("sizes", F.lit(0).cast("long"), lambda s, x: s + x) / room)
    done, ring = [], Window.partitionBy("stretch").orderBy("island")
    whole = Window.partitionBy("stretch")
    for epoch in range(EPOCHS):
        islands = cut_lineage(spark, islands.repartition("stretch", "island").mapInArrow(_epoch(room, epoch), islands.schema),
                              "packing-islands")
        best = F.min(F.struct("bins", "island")).over(whole)
        ranked = islands.withColumn("best", best)
        finished = (F.col("best.bins") <= bound) if epoch < EPOCHS - 1 else F.lit(True)
        done.append(ranked.filter(finished & (F.col("best.island") == F.col("island"))))
        around = F.coalesce(F.lag("places").over(ring), F.last("places").over(
            ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        islands = ranked.filter(~finished).withColumn("guest", around).drop("best")
    found = done[0]
    for more in done[1:]:
        found = found.unionByName(more)
    return found.select("stretch", F.explode(F.arrays_zip("items", "places")).alias("p")) \
        .select("stretch", F.col("p.items").alias("item"), F.col("p.places").alias("place"))


def _piece_rows(path: str, room: int, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, count = Encoder(path), 0
        task, last = TaskContext.get().partitionId(), end.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = memoryview(encoder.ids(text.as_py() or "") + last)
                total = len(ids) // 4
                starts = [0, *range(total % room or room, total, room)]
                for piece, (start, to) in enumerate(zip(starts, [*starts[1:], total])):
                    rows.append((doc, piece, start, to - start, zlib.crc32(ids[4 * start:4 * to]),
                                 (task << 24) + count // STRETCH, count % STRETCH))
                    count += 1
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "stretch", "item"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32()]
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
    return run


def pack_documents(spark: SparkSession, docs: DataFrame, length: int = 1024, end_id: int = 2,
                   vocabulary: str | None = None, order: list[str] | None = None) -> DataFrame:
    """Pack the token ids of documents into as few sequences of ``length`` as can be found.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Every document ends with
    ``end_id``; a null text is empty and so has that id alone. Only documents longer than a
    sequence are cut, into whole sequences after a first piece that takes the rest.

    One row returns per piece: ``doc_id``, ``piece`` from 0, ``start`` and ``length`` in its
    document, ``ids_crc32`` of its ids as little-endian unsigned 32-bit integers,
    ``sequence_id``, and ``offset`` in the sequence. Pieces that stand near each other share
    sequences. Documents are taken as they are read, or by the columns ``order``: then sequence
    ids rise in that order from stretch to stretch.
    """
    if order:
        docs = docs.repartitionByRange(*order).sortWithinPartitions(*order)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = texts.mapInArrow(_piece_rows(vocabulary or default_vocabulary(), length, end_id), _PIECES)
    pieces = cut_lineage(spark, pieces, "packing-pieces")
    part = pieces.filter(F.col("length") < length)
    bins = cut_lineage(spark, part.join(_packed(spark, part, length), ["stretch", "item"]), "packing-first")
    in_bin = Window.partitionBy("stretch", "place")
    rated = bins.withColumn("poor", F.sum("length").over(in_bin) < WELL_FILLED * length)
    good = rated.filter("not poor").drop("poor")
    again = rated.filter("poor").drop("poor", "place")
    before = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)  # one row per stretch
    groups = again.groupBy("stretch").agg(F.count("*").alias("n")).select(
        "stretch", F.floor(F.coalesce(F.sum("n").over(before), F.lit(0)) / STRETCH).alias("group"))
    ranked = Window.partitionBy("group").orderBy("stretch", "item")
    again = again.join(groups, "stretch").withColumn("item2", F.row_number().over(ranked))
    moved = again.select(F.col("group").alias("stretch"), F.col("item2").alias("item"), "length")
    moved = _packed(spark, moved, length).select(F.col("stretch").alias("group"), F.col("item").alias("item2"), "place")
    again = again.join(moved, ["group", "item2"]).withColumns({
        "stretch": F.min("stretch").over(Window.partitionBy("group", "place")),
        "place": F.col("place") + 2 * STRETCH}).drop("group", "item2")
    whole = pieces.filter(F.col("length") == length).withColumn("place", F.col("item") + STRETCH)
    packed = good.unionByName(again).unionByName(whole)
    ahead = Window.partitionBy("stretch", "place").orderBy("doc_id", "piece", "item").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(ahead), F.lit(0))
    sequence = F.col("stretch") * 4 * STRETCH + F.col("place")
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", sequence.alias("sequence_id"), offset.alias("offset"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(spark, read_table(spark, data_dir, "documents"))
