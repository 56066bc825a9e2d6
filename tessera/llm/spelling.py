"""Group spelling variants: words one letter apart, through an index of variable-length grams.

A gram starts at every letter of a word and grows while it is frequent, so common beginnings get
long, rare grams and the lists of words that share a gram stay short. The frequent grams are the
dictionary that decides where a gram ends; its size is bounded, whatever the number of words.

One edit changes only the grams that span it. If it can change at most m grams of a word, any m + 1
of its grams hold one that survives. So each word is listed under its m + 1 rarest grams only, and
words that are one letter apart meet there. The edit lies on one side of the gram that survives;
the other side is equal in both words and is made part of the list's name, which shortens the lists.
Words that meet are then compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import cut_lineage

#: Runs of letters: ASCII and Latin-1, as they stand in Java's and Python's patterns.
LETTERS = "[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Most grams in the dictionary, and the fewest words that make a gram frequent; only speed depends on them.
DICTIONARY, FREQUENT = 100_000, 200
#: Letters in the shortest and longest gram.
SHORTEST, LONGEST = 2, 5
#: Stand before and after a word, so that its first and last letters are in as many grams as others.
START, END = "\u0002", "\u0003"


def letter_runs(text: Column) -> Column:
    """All runs of letters of a text, with A-Z lower-cased; null texts have none."""
    runs = F.regexp_extract_all(F.translate(text, CAPITALS, CAPITALS.lower()), F.lit(LETTERS), F.lit(0))
    return F.coalesce(runs, F.array().cast("array<string>"))


def count_words(words: DataFrame, letters: int = 5, least: int = 3) -> DataFrame:
    """Count equal values of ``word`` with at least ``letters`` letters and ``least`` occurrences."""
    return words.filter(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least)


def frequent_grams(words: DataFrame, longest: int) -> dict[str, int]:
    """Grams of up to ``longest`` letters that many words hold, with the number of these words.

    The bound for frequent rises with the number of grams, so at most ``DICTIONARY`` come back.
    """
    word = F.concat(F.lit(START), "word", F.lit(END))

    def of_size(size: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length(word) - size + 1), lambda at: F.substring(word, at, F.lit(size)))

    parts = [of_size(size) for size in range(SHORTEST, longest + 1)]
    total = words.agg(F.sum(F.length(word) * len(parts))).first()[0] or 0
    grams = words.select(F.explode(F.array_distinct(F.concat(*parts))).alias("gram"))
    frequent = grams.groupBy("gram").count().filter(F.col("count") > max(FREQUENT, total // DICTIONARY))
    return {r.gram: r["count"] for r in frequent.collect()}


def grams(word: str, frequent: dict[str, int], longest: int) -> list[tuple[int, int]]:
    """Start and end of the gram at every letter of a word that stands between its two end signs."""
    found = []
    for start in range(len(word) - SHORTEST + 1):
        end = start + SHORTEST
        while end < len(word) and end - start < longest and word[start:end] in frequent:
            end += 1
        found.append((start, end))
    return found


def most_affected(spans: list[tuple[int, int]], length: int) -> int:
    """The most grams that one edit of a word can change: those that span the same letter."""
    change = [0] * (length + 1)
    for start, end in spans:
        change[start] += 1
        change[end] -= 1
    most = here = 0
    for step in change:
        here += step
        most = max(most, here)
    return most


def list_names(word: str, frequent: dict[str, int], longest: int) -> list[str]:
    """The lists that a word stands in: its rarest grams, each with all that is before it, or after it."""
    word = START + word + END
    spans = grams(word, frequent, longest)
    rarest = sorted(spans, key=lambda s: (frequent.get(word[s[0]:s[1]], 0), word[s[0]:s[1]], s[0]))
    kept = rarest[:most_affected(spans, len(word)) + 1]
    return list({name for start, end in kept for name in (word[:end], word[start:]) if name != word})


def near_words(words: DataFrame, letters: int) -> DataFrame:
    """Pairs of words that differ by one inserted, deleted or replaced letter, in both directions.

    ``words`` has distinct values of ``word`` with at least ``letters`` letters, which bounds the
    length of grams: an edit spans no more grams than the longest has letters, and a shorter word
    has no gram to spare. Returns ``word`` and ``near``.
    """
    longest = min(LONGEST, letters)
    frequent = frequent_grams(words, longest)

    @F.pandas_udf("array<string>")
    def names(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda word: list_names(word, frequent, longest))

    listed = words.select("word", F.length("word").alias("letters"), F.explode(names("word")).alias("list"))
    other = listed.select(F.col("word").alias("near"), F.col("letters").alias("near_letters"), "list")
    close = (F.abs(F.col("letters") - F.col("near_letters")) <= 1) & (F.col("word") < F.col("near")) \
        & (F.levenshtein("word", "near", 1) == 1)
    pairs = listed.join(other.hint("merge"), (listed["list"] == other["list"]) & close).select("word", "near").distinct()
    return pairs.select(F.explode(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"))))
                        .alias("pair")).select("pair.*")


def spelling_variants(spark: SparkSession, words: DataFrame, letters: int = 5, times: int = 2) -> DataFrame:
    """The usual form of every word: its most frequent near word, if that is ``times`` as frequent.

    ``words`` has distinct values of ``word`` with at least ``letters`` letters (3 or more), and
    their counts ``n``. Two words are near if one letter is inserted, deleted or replaced. Of equally
    frequent near words, the first by code points is the form. ``root`` follows forms to the last;
    as counts grow with every step, this ends. Returns ``word``, ``form``, ``root``, ``n``,
    ``n_near`` (near words) and ``form_n``; words without a form have null there and are their own
    root. Shorter words, and rows without a word or count, take no part; words given twice count
    once, with their largest ``n``. An empty table gives no rows. Other columns are ignored.
    """
    if letters < 3:
        raise ValueError("words of fewer than 3 letters have no gram that outlasts every edit")
    words = words.filter((F.length("word") >= letters) & F.col("n").isNotNull()).groupBy("word").agg(F.max("n").alias("n"))
    words = cut_lineage(spark, words, "words")
    near = near_words(words.select("word"), letters)
    counted = near.join(words.select(F.col("word").alias("near"), "n"), "near")
    forms = counted.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    usual = -F.col("best.less") >= times * F.col("n")
    found = words.join(forms, "word", "left").select(
        "word", F.when(usual, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n"))
    found = cut_lineage(spark, found, "forms")
    return found.join(_roots(spark, found), "word", "left") \
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(spark: SparkSession, found: DataFrame) -> DataFrame:
    """Last form of every word that has one; each round doubles the steps taken."""
    steps = found.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = cut_lineage(spark, steps.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if not steps.filter("moved").take(1):
            return steps.drop("moved")
        steps = steps.drop("moved")
