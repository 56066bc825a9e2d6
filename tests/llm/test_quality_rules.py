"""Statistics against plain Python, and rules learned from made-up texts and labels."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.llm.quality_rules import judge_quality, text_statistics

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def statistics(text):
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    runs = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    inside = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(inside))


def made_up_texts():
    rng = random.Random(5)
    text = lambda n: " ".join("".join(rng.choices("abcdeéö", k=rng.randint(2, 7))) for _ in range(n))
    good = [text(rng.randint(60, 200)) for _ in range(240)]
    bad = [text(rng.randint(60, 200)).replace("a", "%") for _ in range(80)] + [text(90).upper() for _ in range(80)]
    odd = [None, "", " \n\t", "a a a a", "a b a b a b", "x\nx\n x\nx", "日本 #1 |\x0b|", text(30000), text(20) + "\n" + text(20)]
    return good, bad, odd


@pytest.fixture(scope="module")
def judged(spark):
    good, bad, odd = made_up_texts()
    texts = list(enumerate(good + bad + odd))
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in texts] + [(3, good[3], 0, "x"), (None, "no id", 0, "x")],
                                 "doc_id long, text string, n_words int, good string")
    labels = [(i, int(i < len(good))) for i in range(len(good) + len(bad)) if i % 4] + [(None, 1), (8, None), (12, 7)]
    return docs, judge_quality(spark, docs, spark.createDataFrame(labels, "doc_id long, quality int"))


def test_statistics_equal_plain_python(judged):
    docs, _ = judged
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for row in text_statistics(docs).select("text", *names).collect():
        assert tuple(row)[1:] == statistics(row.text), (row.text or "")[:40]


def test_rules_find_unlabelled_bad_texts(judged):
    good, bad, odd = made_up_texts()
    docs, result = judged
    rows = result.collect()
    assert len(rows) == docs.count()
    kept = {r.doc_id: r.kept for r in rows}
    unlabelled = [i for i in range(len(good) + len(bad)) if i % 4 == 0]
    assert sum(kept[i] == (i < len(good)) for i in unlabelled) >= 0.97 * len(unlabelled)
    assert all(r.rule is None or not r.kept for r in rows)
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) for r in rows)
    assert {r.rule.split()[0] for r in rows if r.rule} == {"symbols_per_word", "capitals"}


def test_empty_tables(spark, judged):
    docs, _ = judged
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert judge_quality(spark, docs.limit(0), labels).count() == 0
    without = judge_quality(spark, docs, labels)
    assert without.filter(F.col("kept") == F.col("base_failed")).count() == 0
