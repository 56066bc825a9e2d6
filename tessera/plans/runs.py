"""Training-run bookkeeping over a (run, metric, step, value) log.

Repeated log rows count once. NaN values (diverged steps) are skipped except when
counting steps. Lower is better for metrics whose name contains ``loss``. Early
stopping is found without a loop: a running best over earlier steps marks the
improvements, and the distance to the last improvement gives the patience count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

PATIENCE = 20
TRAILING = 100
KEYS = ["run_id", "metric"]


def metric_history(log: DataFrame, patience: int = PATIENCE, trailing: int = TRAILING) -> DataFrame:
    log = log.select("run_id", "metric", "step", "value").distinct()
    steps = log.groupBy(*KEYS).agg(F.count_distinct("step").alias("n_steps"))
    ok = log.where(~F.isnan("value"))
    lower = F.col("metric").contains("loss")
    score = F.when(lower, F.col("value")).otherwise(-F.col("value"))    # smaller is better
    ok = ok.withColumn("score", score)
    w = Window.partitionBy(*KEYS).orderBy("step")
    before = F.min("score").over(w.rowsBetween(Window.unboundedPreceding, -1))
    ok = ok.withColumn("pos", F.row_number().over(w)).withColumn(
        "improved", before.isNull() | (F.col("score") < before))
    last_imp = F.max(F.when(F.col("improved"), F.col("pos"))).over(w.rowsBetween(Window.unboundedPreceding, 0))
    ok = ok.withColumn("since", F.col("pos") - last_imp).withColumn(
        "n_ok", F.count("*").over(Window.partitionBy(*KEYS)))
    agg = ok.groupBy(*KEYS).agg(
        F.max("step").alias("last_step"), F.avg("value").alias("mean_value"),
        F.min(F.struct("score", "step")).alias("best"),
        F.min(F.when(F.col("since") == patience + 1, F.col("step"))).alias("stop_step"),
        F.avg(F.when(F.col("pos") > F.col("n_ok") - trailing, F.col("value"))).alias("trailing_mean"))
    out = steps.join(agg, KEYS, "left")
    best_value = F.when(lower, F.col("best.score")).otherwise(-F.col("best.score"))
    return out.select(*KEYS, "n_steps", "last_step", "mean_value", F.col("best.step").alias("best_step"),
                      best_value.alias("best_value"), "trailing_mean", "stop_step")


def training_metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and metric: steps, best step and value, trailing mean and early-stop step."""
    return metric_history(read_table(spark, data_dir, "run_metrics"))


TRAINING_METRIC_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT run_id, metric, step, value FROM run_metrics),
s AS (SELECT run_id, metric, count(DISTINCT step)::BIGINT AS n_steps FROM d GROUP BY ALL),
ok AS (SELECT *, CASE WHEN metric LIKE '%loss%' THEN value ELSE -value END AS score FROM d WHERE isfinite(value) OR isinf(value)),
r AS (SELECT *, row_number() OVER w AS pos, count(*) OVER (PARTITION BY run_id, metric) AS n_ok,
             min(score) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
      FROM ok WINDOW w AS (PARTITION BY run_id, metric ORDER BY step)),
i AS (SELECT *, pos - max(CASE WHEN before IS NULL OR score < before THEN pos END)
               OVER (PARTITION BY run_id, metric ORDER BY step ROWS UNBOUNDED PRECEDING) AS since FROM r),
a AS (SELECT run_id, metric, max(step)::BIGINT AS last_step, avg(value) AS mean_value,
             arg_min(step, (score, step))::BIGINT AS best_step, min(score) AS best_score, bool_or(metric LIKE '%loss%') AS lower,
             min(CASE WHEN since = 21 THEN step END)::BIGINT AS stop_step,
             avg(CASE WHEN pos > n_ok - 100 THEN value END) AS trailing_mean
      FROM i GROUP BY ALL)
SELECT s.run_id, s.metric, n_steps, last_step, mean_value, best_step,
       CASE WHEN lower THEN best_score ELSE -best_score END AS best_value, trailing_mean, stop_step
FROM s LEFT JOIN a USING (run_id, metric)
"""
