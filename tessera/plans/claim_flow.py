"""How claims move: outcomes per partner, the daily review backlog, monthly turnaround and claimants.

Every claim counts once, however many reviews, analyses or payouts it has: those tables are summed up
per claim before they meet the claims, and all of them share the partitioning by ``claim_id``. Rows that
name no existing claim are left out. Group keys are used as stored; NULL is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import SECONDS_PER_DAY, elapsed_days
from tessera.operators.graph import connected_components
from tessera.operators.joins import null_safe_join
from tessera.operators.percentiles import discrete_percentiles, percentile_report
from tessera.plans.claims import review_pairs
from tessera.session import cut_lineage
from tessera.sources.tables import read_table


def claim_outcomes_by_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partner: claims, how many were reviewed to the end, analysed by lawyers, taken to court and
    paid, the amount paid, and the discrete median of days from claim to first payout."""
    claims = read_table(spark, data_dir, "claims").select("claim_id", "partner", "created_at", "amount")
    reviewed = read_table(spark, data_dir, "claim_reviews").where(F.col("finished_at").isNotNull()).groupBy(
        "claim_id").agg(F.lit(1).alias("reviewed"))
    legal = read_table(spark, data_dir, "legal_reviews").groupBy("claim_id").agg(
        F.lit(1).alias("legal"), F.max(F.when(F.col("court_status").isNotNull(), 1)).alias("court"))
    paid = read_table(spark, data_dir, "payouts").groupBy("claim_id").agg(
        F.lit(1).alias("paid"), F.min("paid_at").alias("paid_at"))
    flow = claims.join(reviewed, "claim_id", "left").join(legal, "claim_id", "left").join(paid, "claim_id", "left")
    totals = flow.groupBy("partner").agg(
        F.count("*").alias("n_claims"), F.count("reviewed").alias("n_reviewed"), F.count("legal").alias("n_legal"),
        F.count("court").alias("n_court"), F.count("paid").alias("n_paid"),
        F.sum(F.when(F.col("paid") == 1, F.col("amount"))).alias("paid_amount"))
    waits = claims.join(paid, "claim_id").select("partner", elapsed_days("created_at", "paid_at").alias("median_days"))
    medians = discrete_percentiles(waits, ["partner"], "median_days", [0.5]).drop("p")
    return null_safe_join(totals, medians, ["partner"], "left").select(
        "partner", "n_claims", "n_reviewed", "n_legal", "n_court", "n_paid",
        (100.0 * F.col("n_paid") / F.col("n_claims")).alias("paid_pct"), "paid_amount", "median_days")


def _language_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = review_pairs(read_table(spark, data_dir, "claims"), read_table(spark, data_dir, "claim_reviews"))
    return pairs.select("language", "created_at", "finished_at", "days")


def claim_review_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews started, finished and still open per language and day, and the mean age in days of the open
    ones at the end of the day. Reviews that finish before they start are left out.

    A review adds itself and its start on the day it starts, and takes both away on the day it finishes.
    So open reviews and their mean start are running sums over one row per language and day, and no
    review is repeated for each day it waits."""
    reviews = _language_reviews(spark, data_dir).where(
        F.col("finished_at").isNull() | (F.col("finished_at") >= F.col("created_at")))
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    event = lambda at, created, finished: F.struct(
        F.col(at).cast("date").alias("day"), F.lit(created).alias("created"), F.lit(finished).alias("finished"),
        ((created - finished) * micros("created_at")).cast("decimal(20,0)").alias("start"))
    events = reviews.select("language", F.explode(F.array(event("created_at", 1, 0), event("finished_at", 0, 1))).alias("e"))
    days = events.select("language", "e.*").where(F.col("day").isNotNull()).groupBy("language", "day").agg(
        F.sum("created").alias("n_created"), F.sum("finished").alias("n_finished"), F.sum("start").alias("start"))
    so_far = Window.partitionBy("language").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumn("n_open", F.sum(F.col("n_created") - F.col("n_finished")).over(so_far)).withColumn(
        "starts", F.sum("start").over(so_far))
    midnight = F.unix_micros(F.date_add("day", 1).cast("timestamp")).cast("decimal(20,0)")
    waited = (F.col("n_open") * midnight - F.col("starts")).cast("double")
    return days.select("language", "day", "n_created", "n_finished", "n_open",
                       F.when(F.col("n_open") > 0, waited / F.col("n_open") / (SECONDS_PER_DAY * 1e6)).alias("mean_age_days"))


def claim_turnaround_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished reviews and their discrete median turnaround in days per language and month of creation."""
    done = _language_reviews(spark, data_dir).where(F.col("days") > 0).withColumn(
        "month", F.trunc(F.col("created_at").cast("date"), "month"))
    return percentile_report(done, ["language", "month"], "days", {0.5: "median_days"}, [F.count("*").alias("n")]).select(
        "language", "month", "n", "median_days")


def claimant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims whose payouts went to the same account, directly or through chains of other claims: each
    claim's group (its smallest claim id) with the group's claims, accounts and total amount.

    Spaces in accounts do not count; payouts without an account are left out. An account is named by its
    first claim. Only claims with several accounts link accounts, so all others stay out of the search for
    chains and take the group of their account."""
    claims = read_table(spark, data_dir, "claims").groupBy("claim_id").agg(F.count("*").alias("n"), F.sum("amount").alias("amount"))
    account = F.nullif(F.replace("account", F.lit(" "), F.lit("")), F.lit(""))
    used = read_table(spark, data_dir, "payouts").select("claim_id", account.alias("account")).where(
        F.col("account").isNotNull()).join(claims, "claim_id").dropDuplicates(["claim_id", "account"])
    named = used.withColumn("first", F.min("claim_id").over(Window.partitionBy("account"))).drop("account")
    own = Window.partitionBy("claim_id")
    named = cut_lineage(spark, named.withColumns({
        "place": F.row_number().over(own.orderBy("first")), "lowest": F.min("first").over(own),
        "accounts": F.count(F.when(F.col("first") == F.col("claim_id"), 1)).over(own)}), "claim-accounts")
    links = cut_lineage(spark, named.where("first > lowest").select(
        F.col("lowest").alias("a"), F.col("first").alias("b")).distinct(), "account-links")
    linked = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    chains = connected_components(spark, links, linked).select(F.col("id").alias("lowest"), "comp")
    groups = named.where("place = 1").join(chains, "lowest", "left").withColumn("group_id", F.coalesce("comp", "lowest"))
    sizes = groups.groupBy("group_id").agg(F.sum("n").alias("n_claims"), F.sum("accounts").alias("n_accounts"),
                                           F.sum("amount").alias("total_amount"))
    return groups.select("claim_id", "group_id").join(sizes, "group_id").select(
        "claim_id", "group_id", "n_claims", "n_accounts", "total_amount")


# ---------------------------------------------------------------- DuckDB statements of the reports

CLAIM_OUTCOMES_BY_PARTNER_SQL = """
WITH f AS (
  SELECT c.partner, c.amount, p.paid_at IS NOT NULL AS paid, (epoch_us(p.paid_at) - epoch_us(c.created_at)) / 86400e6 AS days,
         c.claim_id IN (SELECT claim_id FROM claim_reviews WHERE finished_at IS NOT NULL) AS reviewed,
         c.claim_id IN (SELECT claim_id FROM legal_reviews) AS legal,
         c.claim_id IN (SELECT claim_id FROM legal_reviews WHERE court_status IS NOT NULL) AS court
  FROM claims c LEFT JOIN (SELECT claim_id, min(paid_at) AS paid_at FROM payouts GROUP BY claim_id) p USING (claim_id))
SELECT partner, count(*) AS n_claims, count(*) FILTER (reviewed) AS n_reviewed, count(*) FILTER (legal) AS n_legal,
       count(*) FILTER (court) AS n_court, count(*) FILTER (paid) AS n_paid, 100.0 * count(*) FILTER (paid) / count(*) AS paid_pct,
       sum(amount) FILTER (paid) AS paid_amount, percentile_disc(0.5) WITHIN GROUP (ORDER BY days) AS median_days
FROM f GROUP BY partner
"""

_LANGUAGE_REVIEWS_SQL = """
r AS (SELECT c.language, r.* FROM (SELECT DISTINCT * FROM claim_reviews) r JOIN claims c USING (claim_id))"""

CLAIM_REVIEW_BACKLOG_SQL = f"""
WITH {_LANGUAGE_REVIEWS_SQL},
ok AS (SELECT language, created_at, finished_at FROM r WHERE finished_at IS NULL OR finished_at >= created_at),
d AS (SELECT language, created_at::DATE AS day FROM ok UNION
      SELECT language, finished_at::DATE FROM ok WHERE finished_at IS NOT NULL)
SELECT d.language, d.day, count(*) FILTER (ok.created_at::DATE = d.day) AS n_created,
       count(*) FILTER (ok.finished_at::DATE = d.day) AS n_finished,
       count(*) FILTER (ok.finished_at IS NULL OR ok.finished_at >= d.day + INTERVAL 1 DAY) AS n_open,
       avg((epoch_us(d.day + INTERVAL 1 DAY) - epoch_us(ok.created_at)) / 86400e6)
         FILTER (ok.finished_at IS NULL OR ok.finished_at >= d.day + INTERVAL 1 DAY) AS mean_age_days
FROM d JOIN ok ON d.language IS NOT DISTINCT FROM ok.language AND ok.created_at < d.day + INTERVAL 1 DAY
GROUP BY d.language, d.day
"""

CLAIM_TURNAROUND_BY_MONTH_SQL = f"""
WITH {_LANGUAGE_REVIEWS_SQL},
p AS (SELECT language, date_trunc('month', created_at)::DATE AS month,
             (epoch_us(finished_at) - epoch_us(created_at)) / 86400e6 AS days FROM r)
SELECT language, month, count(*) AS n, percentile_disc(0.5) WITHIN GROUP (ORDER BY days) AS median_days
FROM p WHERE days > 0 GROUP BY language, month
"""

CLAIMANT_GROUPS_SQL = """
WITH RECURSIVE u AS (
  SELECT DISTINCT claim_id, replace(account, ' ', '') AS account FROM payouts
  WHERE replace(account, ' ', '') <> '' AND claim_id IN (SELECT claim_id FROM claims)),
reach(claim_id, other) AS (
  SELECT claim_id, claim_id FROM u UNION
  SELECT r.claim_id, b.claim_id FROM reach r JOIN u a ON a.claim_id = r.other JOIN u b ON b.account = a.account),
g AS (SELECT claim_id, min(other) AS group_id FROM reach GROUP BY claim_id)
SELECT g.claim_id, g.group_id, s.n_claims, a.n_accounts, s.total_amount FROM g
JOIN (SELECT group_id, count(*) AS n_claims, sum(amount) AS total_amount FROM g JOIN claims USING (claim_id) GROUP BY 1) s
  USING (group_id)
JOIN (SELECT group_id, count(DISTINCT account) AS n_accounts FROM g JOIN u USING (claim_id) GROUP BY 1) a USING (group_id)
"""
