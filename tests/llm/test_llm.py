"""The training-data operators against brute force, exact round trips and held-out accuracy.

All texts here are made up for the tests.
"""

import hashlib
import itertools
import os
import random
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import token_files, url_filter
from tessera.llm.fingerprints import deleted, document_fingerprints, fingerprint, inserted, likeness
from tessera.llm.languages import document_languages, identify_languages, learn_languages
from tessera.llm.mixing import fair_slots, mix_sources
from tessera.llm.near_duplicates import near_duplicates
from tessera.llm.packing import pack_documents
from tessera.llm.passages import remove_repeated_passages
from tessera.llm.toxicity import ExampleIndex, _sorted_vectors, document_toxicity, score_toxicity
from tessera.llm.url_filter import PAGE_RULES, filter_urls
from tessera.llm.vector_search import top_inner_products

DOCS = "doc_id long, text string, lang string, source string, n_words string, key int"


def made_up_rows(seed: int = 7) -> list[tuple]:
    """Random texts with copies, near copies, shared passages, runs, and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["The", "the", "é", "日本"]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage, base = text(20), text(150).split(" ")
    texts = [text(rng.randint(1, 120)) for _ in range(30)]
    texts += [f"{text(30)}\n{passage}\t{text(30)}" for _ in range(8)]
    texts += [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in range(0, 150, 12)]
    texts += [texts[0]] * 3 + ["a " * 40, "a " * 60, "b a " * 30, "", "   ", None, "one", "x" * 3000]
    texts[2] += " a <|endoftext|> b<|endoftext|>"
    rows = [(i, t, "en", f"s{i % 3}", "kept?", i) for i, t in enumerate(texts)]
    return [*rows, rows[3], rows[3], (None, "no id", None, None, None, None), (5, passage, "en", None, None, 0)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), DOCS).repartition(4).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_passages_match_brute_force(docs, no_docs):
    window, seen, expected = 13, {}, []
    rows = [(i, t, (t or "").encode().split()) for i, t, *_ in made_up_rows()]
    for i, _, w in rows:
        for k in range(len(w) - window + 1):
            seen[tuple(w[k:k + window])] = min(seen.get(tuple(w[k:k + window]), i), i) if i is not None else i
    for i, text, w in rows:
        gone = [False] * len(w)
        for k in range(len(w) - window + 1):
            if i is not None and seen[tuple(w[k:k + window])] < i:
                gone[k:k + window] = [True] * window
        expected.append((i, len(w), sum(gone), b" ".join(x for x, g in zip(w, gone) if not g)))
    got = remove_repeated_passages(docs).collect()
    assert list(got[0].asDict()) == ["doc_id", "text", "lang", "source", "key", "n_words", "n_removed"]
    order = lambda r: (r[0] is None, r[0] or 0, r[1], r[3])
    assert sorted(((r.doc_id, r.n_words, r.n_removed, b" ".join((r.text or "").encode().split())) for r in got),
                  key=order) == sorted(expected, key=order)
    assert remove_repeated_passages(no_docs).count() == 0


def edited_copies(seed: int = 3) -> list[tuple]:
    """Copies of one text with up to 14 words changed: some are similar to each other, most only to the original."""
    rng = random.Random(seed)
    base, rows = [f"v{rng.randrange(500)}" for _ in range(160)], []
    for i in range(120):
        words = list(base)
        for k in rng.sample(range(160), rng.randint(1, 14)):
            words[k] = f"edit{rng.randrange(1000)}"
        rows.append((1000 + i, " ".join(words), None, None, None, None))
    return rows


@pytest.mark.parametrize("length, percent", [(5, 80), (4, 85)])
def test_near_duplicates_match_brute_force(spark, docs, no_docs, length, percent):
    docs = docs.unionByName(spark.createDataFrame(edited_copies(), DOCS))
    rows = [(i, (t or "").encode().lower().split()) for i, t, *_ in made_up_rows() + edited_copies() if i is not None]
    sets = [(i, {tuple(w[k:k + length]) for k in range(max(1, len(w) - length + 1))} if w else set()) for i, w in rows]
    root = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        (_, x), (_, y) = sets[a], sets[b]
        if x and 100 * len(x & y) >= percent * len(x | y):
            old, new = root[b], root[a]
            root = [new if r == old else r for r in root]
    smallest = {r: min(sets[k][0] for k in range(len(sets)) if root[k] == r) for r in root}
    expected = sorted((i, len(s), smallest[root[k]]) for k, (i, s) in enumerate(sets))
    got = near_duplicates(spark, docs, length, percent).filter("doc_id is not null")
    assert sorted(map(tuple, got.select("doc_id", "n_shingles", "component_id").collect())) == expected
    assert near_duplicates(spark, no_docs).count() == 0


def test_fingerprints_ignore_order_and_can_be_edited(spark, sf0001):
    rows = [(1, "a b c\nd e f"), (2, "d e f\na b c"), (3, "a b c"), (4, "d e f"), (5, None), (6, "")]
    prints = fingerprint(spark.createDataFrame(rows, "id long, text string"), ["id"])
    wide = prints.groupBy().pivot("id", [1, 2, 3, 4, 5, 6]).agg(F.first("fingerprint"))
    one, two, first, second = (F.col(str(k)) for k in (1, 2, 3, 4))
    assert all(wide.select(one == two, inserted(first, second) == one, deleted(one, second) == first, one != first,
                           F.col("5") == F.col("6")).first())
    texts = [r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").orderBy("doc_id").collect()]
    found = document_fingerprints(spark, sf0001).orderBy("doc_id").toPandas()
    for k, (text, after) in enumerate(zip(texts, texts[1:] + texts[:1])):
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + after[:quarter]
        assert found.edited_sha256[k] == hashlib.sha256(edited.encode()).hexdigest()
    assert (found.near_edited > found.near_next).mean() > 0.95
    assert found.fingerprint.nunique() == len(set(texts))


def test_fingerprint_counts_one_triple_of_millions(spark):
    text = spark.range(1).select("id", F.repeat(F.lit("w "), 2_200_000).alias("text"))
    lanes = fingerprint(text, ["id"]).first().fingerprint
    assert lanes[0] == 2_200_001 and all(min(n, 2_200_001 - n) <= 3 for n in lanes[5:])


def test_fingerprints_of_long_repeated_lines_stay_alike(spark):
    lines = "one two three four\nfive six seven\n" * 15_000
    prints = fingerprint(spark.createDataFrame([(1, lines), (2, lines + "a new end")], "id long, text string"), ["id"])
    wide = prints.groupBy().pivot("id", [1, 2]).agg(F.first("fingerprint"))
    assert wide.select(likeness(F.col("1"), F.col("2"))).first()[0] > 0.99


def test_packing_keeps_every_token(spark, docs, no_docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = pack_documents(spark, docs, length=64).toPandas()
    total = 0
    for i, text, *_ in made_up_rows()[:40]:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = got[got.doc_id == i].drop_duplicates("piece").sort_values("piece")
        if i not in (3, 5):
            assert own.length.sum() == len(ids) and (own.length[1:] == 64).all()
            assert [zlib.crc32(ids[s:s + n].tobytes()) for s, n in zip(own.start, own.length)] == own.ids_crc32.tolist()
    for _, one in got.sort_values("offset").groupby("sequence_id"):
        assert one.offset.tolist() == [0, *one.length.cumsum()[:-1]] and one.length.sum() <= 64
        total += one.length.sum()
    assert got.sequence_id.nunique() <= 1.05 * total / 64 + 1
    assert pack_documents(spark, no_docs).count() == 0


def test_packing_follows_the_written_order(spark, scratch):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(["a", "b", "cd"], k=rng.randint(1, 40 if i < 9000 else 400)))) for i in range(12_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.repartitionByRange(3, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{scratch}/docs")
    got = corpus_pipeline.pack_sequences(spark, spark.read.parquet(f"{scratch}/docs"), scratch).toPandas()
    assert sorted(got.doc_id) == list(range(12_000)) and (got.groupby("sequence_id").length.sum() <= 1024).all()
    first = got.groupby("sequence_id").doc_id.min().sort_index().to_numpy()
    assert (np.maximum.accumulate(first) - first).max() <= 4096


def test_mix_keeps_shares_and_rows(spark, docs, no_docs):
    for weights in ({"a": 5.0, "b": 2.0, "c": 0.1}, {"big": 10.0, **{f"s{i}": 1 + i / 37 for i in range(20)}}):
        blocks = {s: int(30_000 * w / sum(weights.values())) + 2 for s, w in weights.items()}
        found = fair_slots(blocks, weights)
        assert sorted(itertools.chain(*found.values())) == list(range(sum(blocks.values())))
        for source, slots in found.items():
            served = np.searchsorted(slots, np.arange(30_000))
            assert np.abs(served - np.arange(30_000) * weights[source] / sum(weights.values())).max() < 1
    got = mix_sources(spark, docs, block_chars=100)
    assert got.count() == docs.count()
    blocks = got.select("source", "mix_block", "mix_slot").distinct().toPandas()
    assert blocks.mix_slot.is_unique
    assert mix_sources(spark, no_docs).count() == 0


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = rng.integers(-3, 4, (700, 6))
    table = [(i, r.tolist()) for i, r in enumerate(rows)] + [(7, rows[7].tolist()), (900, None), (901, [1, None]), (None, [1])]
    got = top_inner_products(spark, spark.createDataFrame(table, "vec_id long, values array<long>"), F.col("vec_id") % 20 == 0)
    expected = []
    for q in range(0, 700, 20):
        scores = rows @ rows[q]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:5]
        expected += [(q, k + 1, i, scores[i]) for k, i in enumerate(best)]
    assert sorted(map(tuple, got.collect())) == expected


def test_url_rules_and_models(spark):
    urls = [f"http://news{i}.example.org/fr/{i}" for i in range(40)] + [f"http://s{i}.example.com/de/{i}" for i in range(40)]
    urls += ["HTTPS://Example.ORG/es/1?x#y", "http://notorg/", "ftp://a.b.org", "no address", None, "http://t.example.net/de/9"]
    got = filter_urls(spark.createDataFrame([(u, "old") for u in urls], "url string, rule string"), PAGE_RULES).toPandas()
    got = got.set_index("url")[["host", "path", "rule", "verdict"]].astype(object).where(lambda x: x.notna(), None)
    assert got.loc["HTTPS://Example.ORG/es/1?x#y"].tolist() == ["example.org", "/es/1", "example.org/es/", "block"]
    assert got.loc["ftp://a.b.org"].tolist()[:3] == ["a.b.org", "", None]
    assert got.loc["no address"].tolist() == ["", "", None, "block"]
    assert got.loc["http://t.example.net/de/9", "verdict"] == "block"
    assert got.loc["http://notorg/", "rule"] is None


def test_url_models_count_every_known_url(spark):
    # Made-up addresses: the models need the 24,000 accepted ones and the 600 rejected ones alike.
    known = spark.range(24_600).selectExpr("if(id < 24000, concat('http://a', id, '.org/'), concat('http://b', id, '.com/de/')) AS url")
    learnt = known.select(F.when(F.col("url").contains(".org"), "allow").otherwise("block").alias("verdict"),
                          F.col("url").alias("known_url"))
    counts = url_filter._counts(learnt)
    start = np.zeros(1, np.uint64)
    assert [counts[url_filter._places(start, 0, False, v)][0] for v in (0, 1)] == [
        learnt.filter(F.col("verdict") == v).agg(F.sum(F.length("known_url"))).first()[0] for v in ("block", "allow")]


def test_languages_of_unseen_texts(spark, sf001, docs, no_docs):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, sf001).filter("held_out").join(truth, "doc_id").toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.97
    model = learn_languages(docs)
    odd = identify_languages(docs, model).toPandas()
    assert set(odd.lang_pred[odd.text.fillna("").str.strip() == ""]) == {"und"} and odd.score.between(0, 1).all()
    assert identify_languages(no_docs, model).count() == 0


def test_toxicity_of_unseen_texts(spark, data_root, docs, no_docs):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    found = document_toxicity(spark, folder).filter("held_out").join(labels, "doc_id").toPandas()
    assert found.predicted[found.toxic == 1].mean() > 0.9 and found.predicted[found.toxic == 0].mean() < 0.02
    examples = docs.select("text", F.lit(0).alias("label"))
    assert score_toxicity(spark, docs, examples).filter("score between 0 and 1").count() == docs.count()
    assert score_toxicity(spark, no_docs, examples.limit(0)).count() == 0


def test_example_vectors_are_joined_and_sorted_in_one_shuffle(spark):
    """Made-up examples: two texts with the same terms and other labels, one whose terms are rarer, and one without terms."""
    rows = [(1, 2, [-5, 9], [1, 3]), (0, 1, [-5, 9], [1, 3]), (0, 4, [7], [1]), (1, 1, [], [])]
    parsed = spark.createDataFrame(rows, "label int, size long, terms array<long>, counts array<int>")
    shared = {"known": np.array([-5, 7, 9]), "weights": np.ones(3, np.float32), "common": np.array([2, 0])}
    vectors = _sorted_vectors(parsed, spark.sparkContext.broadcast(shared))
    assert vectors._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert [(r["size"], r.toxic, r.numbers) for r in vectors.collect()] == [(1, 1, []), (4, 0, [1]), (3, 2, [0, 2])]


def test_toxicity_compares_all_terms(spark):
    rng = random.Random(5)
    rows = [(" ".join(rng.choices([f"w{i}" for i in range(300)], k=rng.randint(5, 40))), int(i % 9 == 0)) for i in range(400)]
    examples = spark.createDataFrame(rows, "text string, label int")
    texts = spark.createDataFrame([(t,) for t, _ in rows[:50]] + [("unseen",)], "text string").withColumn("key", F.col("text"))
    got = {r.key: r for r in score_toxicity(spark, texts, examples).collect()}
    assert got["unseen"].evidence == []
    for text, label in rows[:50]:
        nearest = got[text].evidence
        assert len(nearest) == 3 and nearest[0].asDict() == {"cosine": 1.0, "examples": 1, "toxic": label}
        assert nearest[0].cosine > nearest[1].cosine >= nearest[2].cosine > 0


def test_nearest_examples_match_brute_force():
    rng = np.random.default_rng(3)
    dense = np.where(rng.random((700, 900)) < 40 / np.arange(40, 940), rng.random((700, 900)), 0).astype(np.float32)
    dense[5] = dense[6]
    dense /= np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-9)
    examples, queries = dense[:600], dense[600:]
    row, terms = np.nonzero(examples)
    index = ExampleIndex(np.ones(900, np.float32), np.arange(100), np.append(0, np.cumsum(np.bincount(row, minlength=600))),
                         terms, examples[row, terms], np.ones(600), np.zeros(600))
    row, terms = np.nonzero(queries)
    found, near = index.nearest(row, terms, queries[row, terms], len(queries), k=10)
    cosines = queries.astype(float) @ examples.T.astype(float)
    assert np.allclose(near, -np.sort(-cosines, axis=1)[:, :10], atol=2e-5)
    assert np.allclose(near, np.take_along_axis(cosines, found, 1), atol=2e-5)


@pytest.mark.parametrize("width", [2, 4])
def test_token_counts_across_blocks(spark, scratch, monkeypatch, width):
    monkeypatch.setattr(token_files, "BLOCK", 7)
    lengths = [3, 0, 0, 25, 6, 7, 1]
    ids = np.concatenate([np.append(np.full(n, 5), 9) for n in lengths] + [np.full(4, 5)]).astype(f"<u{width}")
    for name, content in (("a.bin", ids.tobytes()), ("b.bin", b"")):
        with open(os.path.join(scratch, name), "wb") as file:
            file.write(content)
    got = token_files.count_document_tokens(spark, scratch, 9, width).orderBy("document").toPandas()
    assert got.n_tokens.tolist() == [*lengths, 4] and got.ended.tolist() == [True] * 7 + [False]
    assert isinstance(got, pd.DataFrame) and got.start.tolist() == [0, *np.cumsum(np.array(lengths) + 1).tolist()]
