"""Spelling variants against every pair of made-up words."""

import random
from itertools import combinations

from tessera.llm.spelling import count_words, letter_runs, spelling_variants
from pyspark.sql import functions as F


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[at + (len(a) == len(b)):] == b[at + 1:]


def made_up_words(letters):
    rng = random.Random(letters)
    words = {"".join(rng.choices("abé", k=rng.randint(letters, letters + 3))) for _ in range(300)}
    words |= {"".join(rng.choices(["tion", "en", "er", "a"], k=rng.randint(3, 5))) for _ in range(200)}
    words |= {"a" * n for n in range(letters, 15)} | {"b" * 3000, "b" * 2999 + "c"}
    return {w: rng.choice([3, 3, 5, 6, 12, 30, 100]) for w in sorted(words) if len(w) >= letters}


def check(spark, letters):
    n = made_up_words(letters)
    near = {w: [] for w in n}
    for a, b in combinations(n, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {w: min(v, key=lambda x: (-n[x], x)) for w, v in near.items() if v}
    form = {w: f for w, f in form.items() if n[f] >= 2 * n[w]}
    expected = set()
    for w in n:
        root = w
        while root in form:
            root = form[root]
        expected.add((w, form.get(w), root, n[w], len(near[w]), n.get(form.get(w))))
    rows = [(w, k, "x") for w, k in n.items()] + [("aaaaa", 1, "x"), ("ab", 50, "x"), (None, 5, "x"), ("abbab" * 3, None, "x")]
    found = spelling_variants(spark, spark.createDataFrame(rows, "word string, n long, near string"), letters)
    assert set(map(tuple, found.collect())) == expected and found.count() == len(expected)


def test_variants_equal_all_pairs(spark, monkeypatch):
    check(spark, 5)
    monkeypatch.setattr("tessera.llm.spelling.FREQUENT", 3)  # longer grams
    check(spark, 5)
    check(spark, 3)


def test_words_of_texts(spark):
    rows = [(1, "Straße ÄRGER-Straße x1straße"), (2, "straße, ärger"), (3, None), (4, "")]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    counts = count_words(texts.select(F.explode(letter_runs(F.col("text"))).alias("word")))
    assert list(map(tuple, counts.collect())) == [("straße", 4)]
    assert spelling_variants(spark, counts.limit(0)).count() == 0
