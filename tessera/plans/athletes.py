"""Athlete body-measure reports: missingness, grouped median imputation and BMI spread.

Heights and weights arrive as text with ``'NA'`` for missing. Groups are
(sport, year, sex, season). A group is usable when it has at least ten complete rows
and under half of its rows incomplete; gaps in usable groups are filled with the
group's discrete median, computed as numbers (never as text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.reports import impute_group_median, missingness
from tessera.sources.tables import read_table

GROUP = ["sport", "year", "sex", "season"]
MISSING = "NA"
MIN_COMPLETE = 10
MAX_PCT_INCOMPLETE = 50.0


def group_missingness(athletes: DataFrame) -> DataFrame:
    """Per group: incomplete, complete and total rows, percent incomplete, difference and
    whether the group is usable for imputation."""
    return missingness(athletes, ["height", "weight"], GROUP, MISSING, MIN_COMPLETE, MAX_PCT_INCOMPLETE)


def impute_athletes(athletes: DataFrame) -> DataFrame:
    """Rows of usable groups with height and weight filled by group medians, plus BMI."""
    rows = impute_group_median(athletes, ["height", "weight"], GROUP, MISSING, MIN_COMPLETE, MAX_PCT_INCOMPLETE)
    wf, hf = F.col("weight_filled"), F.col("height_filled")
    return rows.select("athlete_id", "name", "sex", "year", "season", "sport", "event", wf, hf,
                       (wf / F.pow(hf / 100.0, 2)).alias("bmi"))


def athlete_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sport, year, sex and season: incomplete vs complete measurement rows."""
    return group_missingness(read_table(spark, data_dir, "athletes"))


def athlete_median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable groups' rows with height and weight filled by group medians, plus BMI."""
    return impute_athletes(read_table(spark, data_dir, "athletes"))


def athlete_bmi_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sample standard deviation of BMI per sport, sex and year."""
    imputed = impute_athletes(read_table(spark, data_dir, "athletes"))
    return imputed.groupBy("sport", "sex", "year").agg(
        F.count("*").alias("n"), F.stddev_samp("bmi").alias("std_bmi"))


_NUMERIC = """
a AS (SELECT *, TRY_CAST(NULLIF(height, 'NA') AS DOUBLE) AS h, TRY_CAST(NULLIF(weight, 'NA') AS DOUBLE) AS w
      FROM athletes)"""

ATHLETE_MISSINGNESS_SQL = """
SELECT sport, year, sex, season,
       count(*) FILTER (WHERE height = 'NA' OR weight = 'NA')::BIGINT AS n_incomplete,
       count(*) FILTER (WHERE NOT (height = 'NA' OR weight = 'NA'))::BIGINT AS n_complete,
       count(*)::BIGINT AS n_total,
       100.0 * count(*) FILTER (WHERE height = 'NA' OR weight = 'NA') / count(*) AS pct_incomplete,
       (count(*) FILTER (WHERE NOT (height = 'NA' OR weight = 'NA'))
        - count(*) FILTER (WHERE height = 'NA' OR weight = 'NA'))::BIGINT AS diff,
       count(*) FILTER (WHERE NOT (height = 'NA' OR weight = 'NA')) >= 10
       AND 100.0 * count(*) FILTER (WHERE height = 'NA' OR weight = 'NA') / count(*) < 50 AS eligible
FROM athletes GROUP BY sport, year, sex, season
"""

ATHLETE_IMPUTED_SQL = f"""
WITH {_NUMERIC},
g AS (SELECT sport, year, sex, season,
             percentile_disc(0.5) WITHIN GROUP (ORDER BY h) AS mh,
             percentile_disc(0.5) WITHIN GROUP (ORDER BY w) AS mw
      FROM a GROUP BY sport, year, sex, season
      HAVING count(*) FILTER (WHERE h IS NOT NULL AND w IS NOT NULL) >= 10
         AND 100.0 * count(*) FILTER (WHERE height = 'NA' OR weight = 'NA') / count(*) < 50),
imp AS (
  SELECT a.athlete_id, a.name, a.sex, a.year, a.season, a.sport, a.event,
         coalesce(a.w, g.mw) AS weight_filled, coalesce(a.h, g.mh) AS height_filled,
         coalesce(a.w, g.mw) / pow(coalesce(a.h, g.mh) / 100.0, 2) AS bmi
  FROM a JOIN g USING (sport, year, sex, season)
)"""

ATHLETE_MEDIAN_IMPUTATION_SQL = f"{ATHLETE_IMPUTED_SQL} SELECT * FROM imp"

ATHLETE_BMI_DISPERSION_SQL = f"""{ATHLETE_IMPUTED_SQL}
SELECT sport, sex, year, count(*)::BIGINT AS n, stddev_samp(bmi) AS std_bmi FROM imp GROUP BY sport, sex, year
"""
