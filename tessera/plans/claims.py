"""Compensation-claim reports: review turnaround, court durations, matching and counts.

Inputs are the ``claims``, ``claim_reviews``, ``legal_reviews`` and ``payouts``
tables. Review rows may be repeated copies of the same ``review_id``; every report
counts a review once. Group keys (language, trip type, partner) are used exactly as
stored and a NULL key forms its own group.

Plan shape: one shuffle on ``claim_id`` for the claim/review join (reviews are
de-duplicated after the join, which reuses that partitioning), then partial
aggregation on the report keys. Medians and quartiles use the bucketed exact
percentile operator, so a hot partner does not land in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import elapsed_days, safe_div, whole_days
from tessera.operators.percentiles import discrete_percentiles, percentile_report
from tessera.sources.store import export_csv
from tessera.sources.tables import read_table

PAID_PREFIX = "wyp"            # paid claim states start with this prefix
ACCEPTED = "zaakceptowany"     # legal review status "accepted"
POLISH = "pl"
MIN_GROUP_REVIEWS = 10         # report groups need more than this many reviews
LADDER = (0.001, 0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 0.8, 0.9, 0.95, 0.99)


# ---------------------------------------------------------------- building blocks

def review_pairs(claims: DataFrame, reviews: DataFrame, flags: tuple[str, ...] = ()) -> DataFrame:
    """(claim, review) pairs: reviews of unknown claims drop out, copies count once.

    Adds ``days`` = review finish minus review creation, in days. Only the review
    ``flags`` asked for are carried, so the scan reads no other column.
    """
    c = claims.select("claim_id", "language", "trip_type", "partner")
    r = reviews.select("review_id", "claim_id", "created_at", "finished_at", *flags)
    # Copies of a review are identical rows, so a DISTINCT after the join (which
    # reuses the claim_id partitioning) counts each review once.
    pairs = c.join(r, "claim_id").distinct()
    return pairs.withColumn("days", elapsed_days("created_at", "finished_at"))


def turnaround_stats(pairs: DataFrame, keys: list[str], min_count: int | None = None,
                     quartiles: bool = False) -> DataFrame:
    """Count, mean, sample std, min, max and discrete median (optionally quartiles) of
    positive ``days`` per group, in one profile aggregation plus one ranking pass."""
    pos = pairs.where(F.col("days") > 0)
    aggs = [F.count("*").alias("n"), F.avg("days").alias("mean_days"),
            F.stddev_samp("days").alias("std_days"), F.min("days").alias("min_days"),
            F.max("days").alias("max_days")]
    names = {0.25: "q1_days", 0.5: "median_days", 0.75: "q3_days"} if quartiles else {0.5: "median_days"}
    having = F.col("n") > min_count if min_count is not None else None
    return percentile_report(pos, keys, "days", names, aggs, having)


def _claims(spark, data_dir):
    return read_table(spark, data_dir, "claims")


def _pairs(spark, data_dir, flags: tuple[str, ...] = ()):
    return review_pairs(_claims(spark, data_dir), read_table(spark, data_dir, "claim_reviews"), flags)


# ---------------------------------------------------------------- turnaround reports

def claim_turnaround_by_partner(spark: SparkSession, data_dir: str,
                                export_to: str | None = None) -> DataFrame:
    """Turnaround in days per language, trip type and partner for groups of more than
    ten reviews: count, mean, discrete median, mean/median and sample std."""
    keys = ["language", "trip_type", "partner"]
    pairs = _pairs(spark, data_dir).where(F.col("partner").isNotNull())
    s = turnaround_stats(pairs, keys, MIN_GROUP_REVIEWS)
    out = s.select(*keys, "n", "mean_days", "median_days",
                   safe_div("mean_days", "median_days").alias("mean_to_median"), "std_days")
    if export_to:
        export_csv(out, export_to, single_file=True)
    return out


def claim_turnaround_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turnaround per claim language: count, mean days and hours, mean/median ratio."""
    s = turnaround_stats(_pairs(spark, data_dir), ["language"])
    return s.select("language", "n", "mean_days", (F.col("mean_days") * 24).alias("mean_hours"),
                    safe_div("mean_days", "median_days").alias("mean_to_median"))


def claim_turnaround_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language and trip type (segments of more than ten reviews): turnaround and
    the percent change of mean days from the previous trip type of the language
    (trip types ascending, NULL last)."""
    keys = ["language", "trip_type"]
    s = turnaround_stats(_pairs(spark, data_dir), keys, MIN_GROUP_REVIEWS)
    # The window runs over the small per-segment aggregate, partitioned by language.
    w = Window.partitionBy("language").orderBy(F.col("trip_type").asc_nulls_last())
    prev = F.lag("mean_days").over(w)
    return s.select(*keys, "n", "mean_days",
                    safe_div("mean_days", "median_days").alias("mean_to_median"),
                    (F.col("mean_days") * 24).alias("mean_hours"),
                    safe_div((F.col("mean_days") - prev) * 100, prev).alias("pct_change"))


def claim_turnaround_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of turnaround days per language and trip type."""
    keys = ["language", "trip_type"]
    s = turnaround_stats(_pairs(spark, data_dir), keys, quartiles=True)
    return s.select(*keys, "n", "median_days", "q1_days", "q3_days", "max_days", "min_days")


# ---------------------------------------------------------------- legal reviews

def court_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legal analyses sent to court whose claim exists, with the claim language and
    ``days`` = |whole days from legal start to court reply| (NULL without a reply)."""
    legal = read_table(spark, data_dir, "legal_reviews").where(F.col("court_status").isNotNull())
    c = _claims(spark, data_dir).select("claim_id", "language")
    cases = legal.select("legal_id", "claim_id", "started_at", "court_reply_at").join(c, "claim_id")
    return cases.withColumn("days", F.abs(whole_days("started_at", "court_reply_at")).cast("double"))


def legal_case_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Court cases per language with mean and discrete median absolute whole days."""
    cases = court_cases(spark, data_dir)
    s = percentile_report(cases, ["language"], "days", {0.5: "median_days"},
                          [F.count("*").alias("n_cases"), F.avg("days").alias("mean_days")])
    return s.select("language", "n_cases", "mean_days", "median_days",
                    safe_div("mean_days", F.nullif("median_days", F.lit(0.0))).alias("mean_to_median"))


def legal_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eleven-point discrete percentile ladder of court case days per language."""
    return discrete_percentiles(court_cases(spark, data_dir), ["language"], "days", LADDER)


def legal_cost_share_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discrete quartiles of each legal analysis's percentage share of total cost."""
    legal = read_table(spark, data_dir, "legal_reviews").select("claim_id", "cost")
    rows = legal.join(_claims(spark, data_dir).select("claim_id"), "claim_id").where(F.col("cost").isNotNull())
    # share = 100 * cost / total is increasing in cost, so the quartiles of the share
    # are the shares of the cost quartiles: one profile pass gives the total as well.
    q = percentile_report(rows, [], "cost", {0.25: "q1", 0.5: "q2", 0.75: "q3"},
                          [F.sum("cost").alias("total")])
    share = lambda c: (F.col(c) * 100) / F.col("total")
    return q.select(share("q1").alias("q1_share"), share("q3").alias("q3_share"),
                    share("q2").alias("median_share"))


def legal_reviews_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legal analyses started per year with the previous year's count and the change."""
    legal = read_table(spark, data_dir, "legal_reviews")
    yearly = legal.groupBy(F.year("started_at").alias("year")).agg(F.count("*").alias("n"))
    # One row per calendar year: the ordered window runs over a tiny aggregate.
    w = Window.partitionBy(F.lit(0)).orderBy("year")
    prev = F.lag("n").over(w)
    return yearly.select("year", "n", prev.alias("prev_n"), (F.col("n") - prev).alias("change"))


def max_accepted_legal_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest claim amount among claims with an accepted legal review."""
    accepted = read_table(spark, data_dir, "legal_reviews").where(F.col("status") == ACCEPTED).select("claim_id")
    hit = _claims(spark, data_dir).join(accepted, "claim_id", "left_semi")
    return hit.agg(F.max("amount").alias("max_amount"))


# ---------------------------------------------------------------- counts and lists

def claims_in_amount_range(spark: SparkSession, data_dir: str, lo: float = 400.0,
                           hi: float = 500.0) -> DataFrame:
    """Claims with an amount strictly between ``lo`` and ``hi``."""
    c = _claims(spark, data_dir)
    return c.where((F.col("amount") > lo) & (F.col("amount") < hi)).agg(F.count("*").alias("n"))


def review_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 * (claim, review) pairs / claims rows; review fan-out can exceed 100."""
    reviews = read_table(spark, data_dir, "claim_reviews")
    per_claim = reviews.groupBy("claim_id").agg(F.count_distinct("review_id").alias("k"))
    joined = _claims(spark, data_dir).select("claim_id").join(per_claim, "claim_id", "left")
    agg = joined.agg(F.sum(F.coalesce("k", F.lit(0))).alias("pairs"), F.count("*").alias("rows"))
    return agg.select((F.col("pairs").cast("double") * 100 / F.col("rows")).alias("match_pct"))


def undisrupted_claim_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """(claim, review) pairs whose review found the disruption eligible."""
    pairs = _pairs(spark, data_dir, ("disruption_ok",))
    return pairs.where(F.col("disruption_ok")).agg(F.count("*").alias("n"))


def strike_free_bad_weather_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims whose review found no strike but bad weather (NULL flags never qualify)."""
    pairs = _pairs(spark, data_dir, ("no_strike", "weather_ok"))
    hit = pairs.where(F.col("no_strike") & ~F.col("weather_ok"))
    return hit.select("claim_id", "review_id", "no_strike", "weather_ok")


def peak_language_year(spark: SparkSession, data_dir: str, language: str = POLISH) -> DataFrame:
    """Year(s) in which most claims in ``language`` (exact match) were created; ties kept."""
    c = _claims(spark, data_dir).where(F.col("language") == language)
    yearly = c.groupBy(F.year("created_at").alias("year")).agg(F.count("*").alias("n"))
    top = yearly.agg(F.max("n").alias("n"))
    return yearly.join(top, "n").select("year", "n")


def amount_correlation_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of original and granted amounts per language.

    Built from sample covariance and standard deviations so a constant column gives
    NULL instead of a division error."""
    c = _claims(spark, data_dir)
    both = F.col("amount").isNotNull() & F.col("amount_original").isNotNull()
    agg = c.groupBy("language").agg(
        F.covar_samp("amount_original", "amount").alias("cv"),
        F.stddev_samp(F.when(both, F.col("amount_original"))).alias("sx"),
        F.stddev_samp(F.when(both, F.col("amount"))).alias("sy"))
    return agg.select("language", safe_div("cv", F.col("sx") * F.col("sy")).alias("corr"))


def claim_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct partners with their claim counts."""
    c = _claims(spark, data_dir).where(F.col("partner").isNotNull())
    return c.groupBy("partner").agg(F.count("*").alias("n"))


# ---------------------------------------------------------------- similar claims

def paid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payouts of paid claims with the claim's attributes."""
    c = _claims(spark, data_dir).where(F.col("claim_state").startswith(PAID_PREFIX)).select(
        "claim_id", "created_at", "amount", "referral_source", "operator_reason")
    p = read_table(spark, data_dir, "payouts").select("payout_id", "claim_id", "account")
    return p.join(c, "claim_id")


def similar_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each paid claim without a referral source, the later paid claims with a
    source that were paid to the same account for the same operator reason.

    An equi-join on (account, reason) with a residual time predicate; unmatched main
    payouts keep one row with NULL similar columns."""
    paid = paid_rows(spark, data_dir)
    main = paid.where(F.col("referral_source").isNull()).select(
        F.col("claim_id").alias("main_claim_id"), F.col("payout_id").alias("main_payout_id"),
        "account", F.col("amount").alias("main_amount"), F.col("created_at").alias("main_created"),
        F.col("operator_reason").alias("reason"))
    sim = paid.where(F.col("referral_source").isNotNull() & F.col("account").isNotNull()
                     & F.col("operator_reason").isNotNull()).select(
        F.col("claim_id").alias("similar_claim_id"), F.col("payout_id").alias("similar_payout_id"),
        F.col("account").alias("s_account"), F.col("operator_reason").alias("s_reason"),
        F.col("referral_source").alias("similar_source"), F.col("amount").alias("similar_amount"),
        F.col("created_at").alias("s_created"))
    # Main rows with a NULL account or reason can never match. In a shuffled join all NULL
    # keys would hash into one partition, so they get a unique key that no similar row
    # has ("0" + payout id; real keys are prefixed "1") and spread like any other row.
    key = lambda c, pid: F.when(F.col(c).isNotNull(), F.concat(F.lit("1"), F.col(c))).otherwise(
        F.concat(F.lit("0"), F.col(pid).cast("string")))
    main = main.withColumn("_k1", key("account", "main_payout_id")).withColumn("_k2", key("reason", "main_payout_id"))
    sim = sim.withColumn("_s1", F.concat(F.lit("1"), F.col("s_account"))).withColumn(
        "_s2", F.concat(F.lit("1"), F.col("s_reason")))
    cond = (main["_k1"] == sim["_s1"]) & (main["_k2"] == sim["_s2"]) & (sim["s_created"] > main["main_created"])
    j = main.join(sim, cond, "left")
    return j.select("main_claim_id", "main_payout_id", "account", "main_amount", "similar_claim_id",
                    "similar_payout_id", "similar_source", "similar_amount",
                    F.abs(F.col("main_amount") - F.col("similar_amount")).alias("amount_gap"))


def similar_claim_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per main claim: similar-claim rows, true matches and mean main amount over them."""
    pairs = similar_claims(spark, data_dir)
    return pairs.groupBy("main_claim_id").agg(
        F.count("*").alias("n_rows"), F.count("similar_payout_id").alias("n_matches"),
        F.avg("main_amount").alias("mean_amount"))


# ---------------------------------------------------------------- DuckDB statements of the reports

REVIEW_PAIRS_SQL = """
pairs AS (
  SELECT c.claim_id, c.language, c.trip_type, c.partner, r.review_id,
         r.disruption_ok, r.no_strike, r.weather_ok,
         (epoch_us(r.finished_at) - epoch_us(r.created_at)) / 86400e6 AS days
  FROM claims c JOIN (SELECT DISTINCT * FROM claim_reviews) r ON c.claim_id = r.claim_id
)"""

CLAIM_TURNAROUND_BY_PARTNER_SQL = f"""
WITH {REVIEW_PAIRS_SQL}
SELECT language, trip_type, partner, count(*)::BIGINT AS n, avg(days) AS mean_days,
       percentile_disc(0.5) WITHIN GROUP (ORDER BY days)::DOUBLE AS median_days,
       avg(days) / percentile_disc(0.5) WITHIN GROUP (ORDER BY days) AS mean_to_median,
       stddev_samp(days) AS std_days
FROM pairs WHERE partner IS NOT NULL AND days > 0
GROUP BY language, trip_type, partner HAVING count(*) > 10
"""

CLAIM_TURNAROUND_BY_LANGUAGE_SQL = f"""
WITH {REVIEW_PAIRS_SQL}
SELECT language, count(*)::BIGINT AS n, avg(days) AS mean_days, 24 * avg(days) AS mean_hours,
       avg(days) / percentile_disc(0.5) WITHIN GROUP (ORDER BY days) AS mean_to_median
FROM pairs WHERE days > 0 GROUP BY language
"""

CLAIM_TURNAROUND_CHANGE_SQL = f"""
WITH {REVIEW_PAIRS_SQL},
seg AS (
  SELECT language, trip_type, count(*)::BIGINT AS n, avg(days) AS mean_days,
         avg(days) / percentile_disc(0.5) WITHIN GROUP (ORDER BY days) AS mean_to_median,
         24 * avg(days) AS mean_hours
  FROM pairs WHERE days > 0 GROUP BY language, trip_type HAVING count(*) > 10
)
SELECT language, trip_type, n, mean_days, mean_to_median, mean_hours,
       100 * (mean_days - lag(mean_days) OVER w) / lag(mean_days) OVER w AS pct_change
FROM seg WINDOW w AS (PARTITION BY language ORDER BY trip_type ASC NULLS LAST)
"""

CLAIM_TURNAROUND_BOX_SQL = f"""
WITH {REVIEW_PAIRS_SQL}
SELECT language, trip_type, count(*)::BIGINT AS n,
       percentile_disc(0.5) WITHIN GROUP (ORDER BY days)::DOUBLE AS median_days,
       percentile_disc(0.25) WITHIN GROUP (ORDER BY days)::DOUBLE AS q1_days,
       percentile_disc(0.75) WITHIN GROUP (ORDER BY days)::DOUBLE AS q3_days,
       max(days) AS max_days, min(days) AS min_days
FROM pairs WHERE days > 0 GROUP BY language, trip_type
"""

COURT_CASES_SQL = """
cases AS (
  SELECT c.language,
         abs(trunc((epoch_us(l.court_reply_at) - epoch_us(l.started_at)) / 86400e6))::DOUBLE AS days
  FROM legal_reviews l JOIN claims c ON c.claim_id = l.claim_id
  WHERE l.court_status IS NOT NULL
)"""

LEGAL_CASE_DURATION_SQL = f"""
WITH {COURT_CASES_SQL}
SELECT language, count(*)::BIGINT AS n_cases, avg(days) AS mean_days,
       percentile_disc(0.5) WITHIN GROUP (ORDER BY days)::DOUBLE AS median_days,
       avg(days) / nullif(percentile_disc(0.5) WITHIN GROUP (ORDER BY days), 0) AS mean_to_median
FROM cases GROUP BY language
"""

LEGAL_DURATION_PERCENTILES_SQL = f"""
WITH {COURT_CASES_SQL},
q AS (SELECT language, quantile_disc(days, [0.001, 0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 0.8, 0.9, 0.95, 0.99]) AS qs
      FROM cases WHERE days IS NOT NULL GROUP BY language)
SELECT language, unnest([0.001, 0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 0.8, 0.9, 0.95, 0.99])::DOUBLE AS p,
       unnest(qs)::DOUBLE AS days
FROM q
"""

LEGAL_COST_SHARE_QUARTILES_SQL = """
WITH rows AS (
  SELECT l.cost FROM legal_reviews l JOIN claims c ON c.claim_id = l.claim_id WHERE l.cost IS NOT NULL
), s AS (SELECT 100 * cost / (SELECT sum(cost) FROM rows) AS share FROM rows)
SELECT percentile_disc(0.25) WITHIN GROUP (ORDER BY share)::DOUBLE AS q1_share,
       percentile_disc(0.75) WITHIN GROUP (ORDER BY share)::DOUBLE AS q3_share,
       percentile_disc(0.5) WITHIN GROUP (ORDER BY share)::DOUBLE AS median_share
FROM s
"""

LEGAL_REVIEWS_YEARLY_CHANGE_SQL = """
WITH y AS (SELECT year(started_at)::INTEGER AS year, count(*)::BIGINT AS n FROM legal_reviews GROUP BY 1)
SELECT year, n, lag(n) OVER (ORDER BY year) AS prev_n, n - lag(n) OVER (ORDER BY year) AS change FROM y
"""

MAX_ACCEPTED_LEGAL_AMOUNT_SQL = """
SELECT max(c.amount) AS max_amount FROM claims c
JOIN legal_reviews l ON l.claim_id = c.claim_id WHERE l.status = 'zaakceptowany'
"""

CLAIMS_IN_AMOUNT_RANGE_SQL = "SELECT count(*)::BIGINT AS n FROM claims WHERE amount > 400 AND amount < 500"

REVIEW_MATCH_RATE_SQL = """
SELECT 100.0 * (SELECT count(*) FROM claims c JOIN (SELECT DISTINCT * FROM claim_reviews) r
                ON c.claim_id = r.claim_id)::DOUBLE / (SELECT count(*) FROM claims) AS match_pct
"""

UNDISRUPTED_CLAIM_COUNT_SQL = f"""
WITH {REVIEW_PAIRS_SQL}
SELECT count(*)::BIGINT AS n FROM pairs WHERE disruption_ok
"""

STRIKE_FREE_BAD_WEATHER_CLAIMS_SQL = f"""
WITH {REVIEW_PAIRS_SQL}
SELECT DISTINCT claim_id, review_id, no_strike, weather_ok FROM pairs WHERE no_strike AND NOT weather_ok
"""

PEAK_LANGUAGE_YEAR_SQL = """
WITH y AS (SELECT year(created_at)::INTEGER AS year, count(*)::BIGINT AS n FROM claims
           WHERE language = 'pl' GROUP BY 1)
SELECT year, n FROM y WHERE n = (SELECT max(n) FROM y)
"""

AMOUNT_CORRELATION_BY_LANGUAGE_SQL = """
WITH s AS (
  SELECT language, covar_samp(amount_original, amount) AS cv,
         stddev_samp(amount_original) AS sx, stddev_samp(amount) AS sy
  FROM claims WHERE amount IS NOT NULL AND amount_original IS NOT NULL GROUP BY language
)
SELECT g.language, CASE WHEN s.sx > 0 AND s.sy > 0 THEN s.cv / (s.sx * s.sy) END AS corr
FROM (SELECT DISTINCT language FROM claims) g LEFT JOIN s ON g.language IS NOT DISTINCT FROM s.language
"""

CLAIM_PARTNERS_SQL = "SELECT partner, count(*)::BIGINT AS n FROM claims WHERE partner IS NOT NULL GROUP BY partner"

SIMILAR_PAIRS_SQL = """
paid AS (
  SELECT p.payout_id, p.claim_id, p.account, c.created_at, c.amount, c.referral_source, c.operator_reason
  FROM payouts p JOIN claims c ON c.claim_id = p.claim_id WHERE c.claim_state LIKE 'wyp%'
), pairs AS (
  SELECT m.claim_id AS main_claim_id, m.payout_id AS main_payout_id, m.account, m.amount AS main_amount,
         s.claim_id AS similar_claim_id, s.payout_id AS similar_payout_id,
         s.referral_source AS similar_source, s.amount AS similar_amount,
         abs(m.amount - s.amount) AS amount_gap
  FROM (SELECT * FROM paid WHERE referral_source IS NULL) m
  LEFT JOIN (SELECT * FROM paid WHERE referral_source IS NOT NULL) s
    ON m.account = s.account AND m.operator_reason = s.operator_reason AND s.created_at > m.created_at
)"""

SIMILAR_CLAIMS_SQL = f"WITH {SIMILAR_PAIRS_SQL} SELECT * FROM pairs"

SIMILAR_CLAIM_SUMMARY_SQL = f"""
WITH {SIMILAR_PAIRS_SQL}
SELECT main_claim_id, count(*)::BIGINT AS n_rows, count(similar_payout_id)::BIGINT AS n_matches,
       avg(main_amount) AS mean_amount
FROM pairs GROUP BY main_claim_id
"""
