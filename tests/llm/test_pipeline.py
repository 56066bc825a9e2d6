"""All stages of the corpus pipeline in a row, on made-up documents and on none."""

import os
import re

import corpus_pipeline
from tessera.llm.languages import identify_languages, learn_languages
from tessera.llm.passages import remove_repeated_passages
from tests.llm.test_llm import DOCS, made_up_rows


def stored(spark, folder, rows):
    docs = spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t, lang, source, *_ in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    return folder


def test_stages_keep_clean_documents(spark, scratch):
    rows = [r for r in made_up_rows() if r[0] is not None]
    packed = corpus_pipeline.run(spark, stored(spark, scratch, rows)).toPandas()
    filled = packed.groupby("sequence_id").length.sum()
    assert len(packed) and filled.max() <= 1024
    assert set(range(30)) <= set(packed.doc_id)  # texts of their own all stay


def test_no_documents(spark, scratch):
    assert corpus_pipeline.run(spark, stored(spark, scratch, [])).count() == 0


def test_texts_without_labels_have_no_language(spark):
    texts = spark.createDataFrame([(1, "some words", None, "s", None, 0)], DOCS)
    assert learn_languages(texts) is None
    found = identify_languages(texts, None).first()
    assert (found.lang_pred, found.score, found.known) == ("und", 0.0, 0.0)


def test_passages_shuffle_texts_once_beside_other_columns(spark):
    """Made-up texts: the second repeats a passage of the first."""
    words = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, words, "en"), (2, f"x y {words} z", "en")], "doc_id long, text string, lang string")
    cut = remove_repeated_passages(docs)
    assert [(r.doc_id, r.lang, r.n_removed) for r in sorted(cut.collect())] == [(1, "en", 0), (2, "en", 40)]
    plan = cut._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert len(re.findall(r"- Exchange hashpartitioning\(doc_id", plan)) == 1


def test_groups_shuffle_texts_once(spark):
    """Made-up texts: rows that repeat, one without an id, and a copy under another id."""
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (0, "g h i"), (None, "j k l"), (None, "j k l"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
        plan = spark._jvm.PythonSQLUtils.explainString(kept._jdf.queryExecution(), "formatted")
        found = [tuple(r) for r in kept.collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(found, key=str) == sorted([(1, "a b c d e f"), (0, "g h i"), (None, "j k l"), (3, None)], key=str)
    assert len(re.findall(r"\) Exchange\nInput \[\d+\]: \[[^]]*\b(?:text|valueSet)#", plan)) == 1
