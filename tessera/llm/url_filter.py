"""Accept or reject URLs by rules, and by two character models where no rule applies.

URLs that a rule decides teach two Markov models, one of accepted and one of rejected URLs.
A model predicts each byte from the longest contexts it has seen, smoothed by the shorter
ones. The score of a URL is the difference of its log-likelihoods for each byte; URLs held
back from training set the score from which a URL is accepted.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import column_bytes, mix
from tessera.operators.ml import roc_curve
from tessera.sources.tables import read_table

#: Longest context in bytes, and the weight of a shorter context's prediction in counts.
LONGEST, SHORTER = 6, 1.5
#: Places for the counts of all contexts, shared by those whose hashes meet: the models' size is fixed.
PLACES = 2 ** 22


class Rule(NamedTuple):
    """Verdict for a host with its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def _grams(urls: pa.Array) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Row of every byte, and for each context length the hashes of context, and context with byte."""
    data, offsets = column_bytes(urls.cast(pa.binary()))
    data = data[offsets[0]:offsets[-1]].astype(np.uint64)
    row = np.repeat(np.arange(len(urls)), np.diff(offsets))
    at = np.arange(len(data)) + (row + 1) * LONGEST
    padded = np.zeros(len(data) + (len(urls) + 1) * LONGEST, np.uint64)
    padded[at] = data + np.uint64(1)
    before, contexts, grams = np.zeros(len(data), np.uint64), [], []
    for length in range(LONGEST + 1):
        if length:
            before = mix(before + padded[at - length] + np.uint64(1))
        contexts.append(before)
        grams.append(mix(before ^ (padded[at] * np.uint64(0x9E3779B97F4A7C15))))
    return row, contexts, grams


def _places(keys: np.ndarray, length: int, followed: bool, verdict: int) -> np.ndarray:
    """Where the counts of contexts of ``length`` bytes stand, alone or ``followed`` by a byte."""
    salt = np.uint64((4 * length + 2 * followed + verdict + 1) * 0xD1B54A32D192ED03 % 2 ** 64)
    return (mix(keys ^ salt) % np.uint64(PLACES)).astype(np.int64)


def _counts(known: DataFrame) -> np.ndarray:
    """How often each context occurs in the accepted and in the rejected URLs of ``known``."""
    def count(batches):
        total = np.zeros(PLACES, np.int64)
        for batch in batches:
            for verdict, name in enumerate(("block", "allow")):
                _, contexts, grams = _grams(batch["known_url"].filter(pc.equal(batch["verdict"], name)))
                for length, pair in enumerate(zip(contexts, grams)):
                    for followed, keys in enumerate(pair):
                        place, n = np.unique(_places(keys, length, followed, verdict), return_counts=True)
                        total[place] += n
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"place": place, "n": total[place]})
    found = known.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(PLACES, np.int64)
    counts[found["place"].to_numpy()] = found["n"].to_numpy()
    return counts


def _ratios(counts: np.ndarray, urls: pa.Array) -> np.ndarray:
    """Length-normalised log-likelihood ratio of accepted to rejected URLs."""
    row, contexts, grams = _grams(urls)
    chances = []
    for verdict in (0, 1):
        chance = np.full(len(row), 1 / 256)
        for length, (context, gram) in enumerate(zip(contexts, grams)):
            seen, followed = (counts[_places(keys, length, f, verdict)] for f, keys in enumerate((context, gram)))
            # A place may hold counts of several contexts; no byte follows more often than its context occurs.
            chance = (np.minimum(followed, seen) + SHORTER * chance) / (seen + SHORTER)
        chances.append(chance)
    return np.bincount(row, np.log(chances[1] / chances[0]), len(urls)) / np.maximum(np.bincount(row, minlength=len(urls)), 1)


def _threshold(held: DataFrame) -> float:
    """The ``url_score`` that best parts accepted from rejected URLs: the middle, if several do; 0 without both."""
    none = held.sparkSession.createDataFrame([(None, 0.0)], "accepted int, url_score double")
    curve = roc_curve(held.select((F.col("verdict") == "allow").cast("int").alias("accepted"), "url_score").unionByName(none),
                      "accepted", "url_score")
    best = curve.groupBy((F.col("tpr") - F.col("fpr")).alias("gain")).agg(
        F.min("threshold").alias("low"), F.max("threshold").alias("high")).orderBy(F.desc("gain")).first()
    return 0.0 if best["gain"] is None else (best["low"] + best["high"]) / 2


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Text after the host up to the next ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def filter_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``url_score`` to rows with a ``url``.

    The longest rule that fits decides; ``rule`` names it. Elsewhere ``rule`` is null and the
    models' score decides. They count all distinct URLs with a rule but every fifth, by hash, and
    those held back set the score from which a URL is accepted. A missing URL, or one without ``://``, has nothing to fetch: it is
    blocked with a null score. Columns of the same names are replaced.
    """
    pages = pages.withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
    rule, ruled = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = (F.concat(F.lit("."), "host").endswith(f".{r.host}")) & F.col("path").startswith(r.path)
        rule, ruled = F.when(fits, r.host + r.path).otherwise(rule), F.when(fits, r.verdict).otherwise(ruled)
    pages = pages.withColumn("rule", rule).withColumn("verdict", ruled)
    text = F.concat("host", "path")
    known = pages.filter("verdict is not null").select("verdict", text.alias("known_url")).distinct()
    held = F.pmod(F.xxhash64("known_url"), F.lit(5)) == 4
    counts = pages.sparkSession.sparkContext.broadcast(_counts(known.filter(~held)))
    score = F.arrow_udf(lambda urls: pa.array(_ratios(counts.value, urls), pa.float64()), "double")
    threshold = _threshold(known.filter(held).withColumn("url_score", score("known_url")))
    pages = pages.withColumn("url_score", F.when(text != "", score(text)))
    accepted = F.when(F.col("url_score") >= threshold, "allow").otherwise("block")
    return pages.withColumn("verdict", F.coalesce("verdict", accepted))


#: Sites whose pages are wanted or not, by host and path.
PAGE_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every stored page, with the rule that made it, if any."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, PAGE_RULES).select("page_id", "host", "path", "rule", "verdict", "url_score")
