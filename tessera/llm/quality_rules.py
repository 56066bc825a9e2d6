"""Keep or drop texts by a decision list learned from labelled statistics.

Every text is described by a few counts, made by SQL functions alone. Sequential covering learns an
ordered list of rules from labelled texts: a rule grows by the threshold that gains most, until it
covers no good text, is pruned on texts that it has not seen, and takes the bad texts that it covers
out of the rest. Learning reads counts of texts per cell of a grid of thresholds, so its data are
bounded however many texts have labels. The list becomes one conditional expression of Spark that
any reader can check.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import cut_lineage
from tessera.sources.tables import read_table

#: Runs of signs that are no white space, and the signs that count as symbols.
WORDS = r"[^\x20\x09-\x0D]+"
WHITE = " \t\n\x0b\x0c\r"
SYMBOLS = "[#*$%&|<>]"
#: What rules compare: a count and the count it is divided by.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
}
#: Thresholds tried per ratio: its values at these shares of the good and of the bad texts, in order.
SHARES = (0.01, 0.5, 0.99)
#: Most rules, and most conditions in one.
RULES, CONDITIONS = 12, 4
#: Share of bad texts among the unseen ones that a rule covers, and the fewest bad ones there.
PRECISION, LEAST = 0.9, 5


class Condition(NamedTuple):
    """A ratio that is above a threshold, or not; ``place`` is the threshold's among those of the ratio."""

    ratio: str
    place: int
    threshold: float
    above: bool

    def covers(self, cell: dict) -> bool:
        return (cell[self.ratio] > self.place) == self.above

    def column(self) -> Column:
        value = F.col(self.ratio)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.ratio} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _bound(value: Column, use) -> Column:
    """Evaluate ``value`` once and hand it to ``use``, also where that needs it in nested functions."""
    return F.transform(F.array(value), use)[0]


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def _repeated_words(words: Column, length: int = 3) -> Column:
    """Words in runs of ``length`` words that a text holds at least twice.

    Runs are sorted by their hash, so equal ones are neighbours; a run adds the words that the one
    before it, by place, does not hold.
    """
    def runs(w: Column) -> Column:
        starts = F.when(F.size(w) >= length, F.sequence(F.lit(0), F.size(w) - length)).otherwise(F.array().cast("array<int>"))
        return F.sort_array(F.transform(starts, lambda i: F.struct(F.xxhash64(*(F.get(w, i + k) for k in range(length))).alias("h"), i.alias("i"))))

    def repeated(r: Column) -> Column:
        same = lambda x, at: F.coalesce(F.get(r, at)["h"] == x["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(r, lambda x, at: same(x, at - 1) | same(x, at + 1)), lambda x: x["i"]))

    start = F.struct(F.lit(-length).alias("last"), F.lit(0).cast("long").alias("words"))
    added = lambda total, i: F.struct(i.alias("last"), (total["words"] + F.least(i - total["last"], F.lit(length))).alias("words"))
    return F.aggregate(_bound(_bound(words, runs), repeated), start, added)["words"]


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add the counts that rules are made of to a table with ``text``; a null text counts as empty.

    ``n_words``, ``word_chars`` (their code points), ``n_symbols``, ``n_lines`` (lines with a word),
    ``n_dup_lines`` (those equal to an earlier line), ``n_repeat_words`` (words in runs of three that
    the text repeats, first ones included), ``n_capitals`` and ``n_marks``. Columns of these names
    are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORDS), F.lit(0))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(WHITE)) != "")
    counts = F.struct(
        _bound(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeated_words(w).alias("n_repeat_words"))).alias("w"),
        _bound(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"),
                                         (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("l"),
        (F.length(text) - _count(text, f"[{WHITE}]")).alias("word_chars"),
        _count(text, SYMBOLS).alias("n_symbols"), _count(text, "[A-Z]").alias("n_capitals"), _count(text, "[!?]").alias("n_marks"))
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks"]
    group = {"n_words": "w.", "n_repeat_words": "w.", "n_lines": "l.", "n_dup_lines": "l."}
    found = docs.select(*(c for c in docs.columns if c not in names and c != "_counts"), F.explode(F.array(counts)).alias("_counts"))
    return found.withColumns({n: F.col(f"_counts.{group.get(n, '')}{n}") for n in names}).drop("_counts")


def with_ratios(counted: DataFrame) -> DataFrame:
    """Add the ratios that conditions name; a ratio to nothing is 0."""
    return counted.withColumns({name: F.when(F.col(of) > 0, F.col(count) / F.col(of)).otherwise(F.lit(0.0))
                                for name, (count, of) in RATIOS.items()})


def _cells(labelled: DataFrame) -> tuple[dict[str, list[float]], list[dict]]:
    """Thresholds of every ratio, and the labelled texts counted by the thresholds that they exceed.

    There are at most ``(2 * len(SHARES) + 1) ** len(RATIOS)`` cells, whatever the number of texts.
    """
    cuts = {name: set() for name in RATIOS}
    for row in labelled.groupBy("good").agg(*(F.percentile_approx(name, list(SHARES)).alias(name) for name in RATIOS)).collect():
        for name in RATIOS:
            cuts[name].update(row[name])
    thresholds = {name: sorted(found) for name, found in cuts.items()}
    above = [sum(((F.col(name) > t).cast("int") for t in cut), F.lit(0)) for name, cut in thresholds.items()]
    grid = labelled.select(*(n.alias(name) for name, n in zip(thresholds, above)), "good", "unseen")
    counts = grid.groupBy(*thresholds).agg(*(F.count_if((F.col("good") == good) & (F.col("unseen") == unseen)).alias(f"{g}_{u}")
                                             for g, good in (("good", True), ("bad", False))
                                             for u, unseen in (("grow", False), ("prune", True))))
    return thresholds, [r.asDict() for r in counts.collect()]


def _covered(cells: list[dict], rule: Rule, part: str) -> tuple[int, int]:
    """Bad and good texts that fulfil all conditions of a rule."""
    inside = [c for c in cells if all(x.covers(c) for x in rule)]
    return sum(c[f"bad_{part}"] for c in inside), sum(c[f"good_{part}"] for c in inside)


def _grow(cells: list[dict], choices: list[Condition]) -> Rule:
    """Add the condition with the highest gain of information until no good text is covered."""
    rule: Rule = ()
    bad, good = _covered(cells, rule, "grow")
    while bad and good and len(rule) < CONDITIONS:
        def gain(found: tuple[int, int]) -> float:
            return found[0] * (math.log2(found[0] / sum(found)) - math.log2(bad / (bad + good))) if found[0] else 0.0

        inside = [c for c in cells if all(x.covers(c) for x in rule)]
        tried = [(gain(_covered(inside, (x,), "grow")), x) for x in choices]
        best, condition = max(tried, key=lambda t: t[0])
        if best <= 0:
            break
        rule += (condition,)
        bad, good = _covered(cells, rule, "grow")
    return rule


def _prune(cells: list[dict], rule: Rule) -> Rule:
    """Drop last conditions while that makes the rule no worse on texts that it has not seen."""
    def worth(of: Rule) -> float:
        bad, good = _covered(cells, of, "prune")
        return (bad - good) / (bad + good) if bad + good else -1.0

    return max((rule[:n] for n in range(len(rule), 0, -1)), key=lambda r: (worth(r), -len(r)))


def _tightest(rule: Rule) -> Rule:
    """Leave out conditions that a later one on the same ratio includes."""
    return tuple({(x.ratio, x.above): x for x in rule}.values())


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """Rules that find bad texts, in the order learned.

    ``labelled`` has the ratios, ``good`` (boolean) and ``unseen`` (boolean: set aside for pruning).
    Without texts of both kinds there are no rules.
    """
    thresholds, cells = _cells(labelled.filter("good is not null"))
    choices = [Condition(name, place, t, above) for name, cut in thresholds.items() for place, t in enumerate(cut) for above in (True, False)]
    rules: list[Rule] = []
    while len(rules) < RULES and cells:
        grown = _grow(cells, choices)
        if not grown:
            break
        rule = _tightest(_prune(cells, grown))
        bad, good = _covered(cells, rule, "prune")
        if bad < LEAST or bad < PRECISION * (bad + good):
            break
        rules.append(rule)
        cells = [c for c in cells if not all(x.covers(c) for x in rule)]
    return rules


def first_rule(rules: list[Rule]) -> Column:
    """The first rule that a text fulfils, written out; null if none does."""
    found = F.lit(None).cast("string")
    for rule in reversed(rules):
        fulfilled = rule[0].column()
        for condition in rule[1:]:
            fulfilled = fulfilled & condition.column()
        found = F.when(fulfilled, F.lit(" and ".join(map(str, rule)))).otherwise(found)
    return found


def judge_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge every text by fixed limits and by rules learned from labelled ones.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad),
    and labels of other values, or without an id, teach nothing. Returns ``doc_id``, the counts of
    :func:`text_statistics`, ``base_failed`` (fewer than 50 words, or more than half of them in
    repeated runs), ``rule`` (the learned rule that the text fulfils, else null) and ``kept``.
    Texts that fail the limits teach no rules.

    Null and empty texts fail the limits. Repeated rows are judged alike, each on its own. Without
    labels of both kinds only the limits decide. An empty table gives no rows. Other columns are
    dropped.
    """
    counted = cut_lineage(spark, text_statistics(docs.select("doc_id", "text")).drop("text"), "text-statistics")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = with_ratios(counted.withColumn("base_failed", failed))
    known = labels.filter("quality in (0, 1)").select("doc_id", (F.col("quality") == 1).alias("good"))
    labelled = judged.filter(~F.col("base_failed")).join(known, "doc_id") \
        .withColumn("unseen", F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0)
    rule = first_rule(learn_rules(labelled))
    return judged.withColumn("rule", F.when(~F.col("base_failed"), rule)) \
        .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()).drop(*RATIOS)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all stored documents, by rules learned from the stored labels."""
    return judge_quality(spark, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
