"""Credit-applicant and census-survey tables: intake validation, encodings, summary
statistics, histograms, densities and correlations.

Statistics are one-pass aggregations; interpolated quartiles use the exact
distributed percentile operator, so no column is gathered into one task.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.density import joint_density
from tessera.operators.percentiles import percentile_report
from tessera.sources.tables import read_table

NUMERIC = ["income", "credit_limit", "rating", "cards", "age", "education", "balance"]
CATEGORICAL = ["gender", "student", "married", "ethnicity"]
SPLIT_DAY = dt.datetime(2025, 7, 1)
DENSITY_POINTS = 100

# Native country to world region (values compared after trimming; others are 'Rest').
REGIONS = {
    "Asia": ["Cambodia", "China", "Hong", "India", "Iran", "Japan", "Laos", "Philippines", "South", "Taiwan",
             "Thailand", "Vietnam"],
    "North America": ["Canada", "United-States"],
    "South America": ["Columbia", "Ecuador", "El-Salvador", "Guatemala", "Honduras", "Mexico", "Nicaragua", "Peru",
                      "Puerto-Rico"],
    "Pacific": ["Cuba", "Dominican-Republic", "Haiti", "Jamaica", "Trinadad&Tobago"],
    "Eastern Europe": ["Hungary", "Poland", "Yugoslavia"],
    "Western Europe": ["England", "France", "Germany", "Greece", "Holand-Netherlands", "Irland", "Italy", "Portugal",
                       "Scotland"],
}
REST = "Rest"


def _applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "applicants")


# ------------------------------------------------------------------ validation and encodings

def validation_errors() -> Column:
    """Reason codes of broken intake rules, in rule order (NULL numbers fail their rule)."""
    def rule(ok: Column, code: str) -> Column:
        return F.when(F.coalesce(ok, F.lit(False)), F.lit(None)).otherwise(F.lit(code))
    rules = [
        rule(F.col("age").between(18, 99), "age"),
        rule(F.col("education").between(5, 20), "education"),
        rule(F.col("income") >= 0, "income"),
        rule(F.col("cards").between(1, 9), "cards"),
        rule(F.trim("gender").isin("Male", "Female"), "gender"),
        rule(F.col("student").isin("Yes", "No"), "student"),
        rule(F.col("married").isin("Yes", "No"), "married"),
        rule(F.col("ethnicity").isNotNull(), "ethnicity"),
    ]
    return F.array_compact(F.array(*rules))


def applicant_validation(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Every applicant with ``valid`` and the list of broken rules; invalid applicants can
    be written to a quarantine table with their reasons."""
    a = _applicants(spark, data_dir).withColumn("errors", validation_errors())
    out = a.select("applicant_id", (F.size("errors") == 0).alias("valid"), "errors")
    if quarantine:
        a.where(F.size("errors") > 0).write.mode("errorifexists").parquet(quarantine)
    return out


def applicant_category_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column label codes (sorted distinct values) and one multi-hot vector over the
    vocabulary shared by all categorical columns."""
    a = _applicants(spark, data_dir)
    vals = a.select(F.explode(F.array(*[F.struct(F.lit(c).alias("col"), F.col(c).alias("v")) for c in CATEGORICAL]))
                    .alias("x")).select("x.*").where(F.col("v").isNotNull()).distinct()
    # The vocabularies are the distinct category values: a handful of rows.
    per_col = vals.groupBy("col").agg(F.array_sort(F.collect_list("v")).alias("vocab"))
    shared = vals.agg(F.array_sort(F.collect_set("v")).alias("shared"))
    codes = per_col.groupBy().pivot("col", CATEGORICAL).agg(F.first("vocab"))
    v = codes.withColumn("_one", F.lit(1)).join(shared.withColumn("_one", F.lit(1)), "_one")
    out = a.withColumn("_one", F.lit(1)).join(F.broadcast(v.select("_one", "shared", *[F.col(c).alias(f"{c}_vocab")
                                                                                      for c in CATEGORICAL])), "_one")
    code = lambda c: F.when(F.col(c).isNotNull(), F.array_position(f"{c}_vocab", F.col(c)) - 1).cast("int")
    present = F.array(*[F.col(c) for c in CATEGORICAL])
    multi = F.transform("shared", lambda s: F.when(F.array_contains(present, s), 1.0).otherwise(0.0))
    return out.select("applicant_id", *[code(c).alias(f"{c}_code") for c in CATEGORICAL], multi.alias("multi_hot"))


# ------------------------------------------------------------------ quartile bins

def quartile_table(a: DataFrame) -> DataFrame:
    """One row: the interpolated quartiles q1, q2, q3 of balance."""
    return percentile_report(a, [], "balance", {0.25: "q1", 0.5: "q2", 0.75: "q3"}, interpolate=True)


def balance_bin(col: str = "balance") -> Column:
    b = F.col(col)
    return (F.when(b <= 0, F.lit(None)).when(b <= F.col("q1"), 0).when(b <= F.col("q2"), 1)
            .when(b <= F.col("q3"), 2).otherwise(3)).cast("int")


def balance_quartile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance binned at its interpolated quartiles (right-closed); balances <= 0 unbinned."""
    a = _applicants(spark, data_dir)
    q = quartile_table(a)
    j = a.withColumn("_one", F.lit(1)).join(q.withColumn("_one", F.lit(1)), "_one")
    return j.select("applicant_id", "balance", balance_bin().alias("bin"), "q1", "q2", "q3")


# ------------------------------------------------------------------ census features

def region_of(country: Column) -> Column:
    t = F.trim(country)
    expr = None
    for region, names in REGIONS.items():
        expr = (F.when(t.isin(*names), region) if expr is None else expr.when(t.isin(*names), region))
    return expr.otherwise(REST)


def hours_band(hours: Column) -> Column:
    return F.when(hours < 40, "<40").when(hours == 40, "40").otherwise(">40")


def income_label(income: Column) -> Column:
    return F.when(F.trim(income) == ">50K", 1).otherwise(0).cast("int")


def income_feature_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """World region of the native country, weekly-hours band and the >50K label."""
    s = read_table(spark, data_dir, "income_survey")
    return s.select("person_id", region_of(F.col("native_country")).alias("region"),
                    hours_band(F.col("hours_per_week")).alias("hours_band"), income_label(F.col("income")).alias("label"))


def income_event_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marginal, joint and conditional shares of people with capital gains and losses."""
    s = read_table(spark, data_dir, "income_survey")
    a, b = F.col("capital_gain") > 0, F.col("capital_loss") > 0
    agg = s.agg(F.count("*").alias("n"), F.count_if(a).alias("na"), F.count_if(b).alias("nb"),
                F.count_if(a & b).alias("nab"))
    d = lambda x, y: F.try_divide(F.col(x).cast("double"), F.col(y).cast("double"))
    return agg.select("n", d("na", "n").alias("p_gain"), d("nb", "n").alias("p_loss"), d("nab", "n").alias("p_both"),
                      d("nab", "nb").alias("p_gain_given_loss"), d("nab", "na").alias("p_loss_given_gain"))


# ------------------------------------------------------------------ summaries

def applicant_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of each numeric column.

    The columns are stacked into (column, value) so one profile and ranking pass serves
    all of them."""
    a = _applicants(spark, data_dir)
    long = a.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v"))
                                        for c in NUMERIC])).alias("x")).select("x.*")
    aggs = [F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
            F.min("v").alias("min"), F.max("v").alias("max")]
    r = percentile_report(long, ["column"], "v", {0.25: "q25", 0.5: "q50", 0.75: "q75"}, aggs, interpolate=True)
    return r.select("column", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def applicant_histogram(spark: SparkSession, data_dir: str, column: str = "income") -> DataFrame:
    """Rice-rule histogram: ``ceil(2 n^(1/3))`` equal-width bins from min to max, the last
    bin closed; empty bins included."""
    a = _applicants(spark, data_dir).where(F.col(column).isNotNull())
    stats = a.agg(F.count("*").alias("n"), F.min(column).alias("lo"), F.max(column).alias("hi")).withColumn(
        "k", F.ceil(2 * F.pow(F.col("n"), F.lit(1.0 / 3))).cast("int")).withColumn(
        "w", (F.col("hi") - F.col("lo")) / F.col("k"))
    j = a.withColumn("_one", F.lit(1)).join(stats.withColumn("_one", F.lit(1)), "_one")
    idx = F.least(F.floor((F.col(column) - F.col("lo")) / F.col("w")), F.col("k") - 1)
    counts = j.groupBy(F.coalesce(idx, F.lit(0)).cast("int").alias("bin")).agg(F.count("*").alias("count"))
    bins = stats.select("n", "lo", "w", F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("bin"))
    out = bins.join(counts, "bin", "left")
    return out.select("bin", (F.col("lo") + F.col("bin") * F.col("w")).alias("lo"),
                      (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("hi"),
                      F.coalesce("count", F.lit(0)).alias("count"),
                      (F.coalesce("count", F.lit(0)) / (F.col("n") * F.col("w"))).alias("density"))


def applicant_density(spark: SparkSession, data_dir: str, column: str = "income",
                      points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points from min to max, Scott bandwidth.

    One aggregation with one kernel sum per grid point: linear in the rows, no row x grid
    product is materialised."""
    a = _applicants(spark, data_dir).where(F.col(column).isNotNull()).select(F.col(column).alias("x"))
    st = a.agg(F.count("*").alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"), F.stddev_samp("x").alias("sd"))
    st = st.withColumn("h", F.col("sd") * F.pow(F.col("n"), F.lit(-0.2)))
    j = a.withColumn("_one", F.lit(1)).join(st.withColumn("_one", F.lit(1)), "_one")
    grid = lambda i: F.col("lo") + F.lit(i) * (F.col("hi") - F.col("lo")) / (points - 1)
    sums = j.groupBy("n", "lo", "hi", "h").agg(
        *[F.sum(F.exp(-F.pow(grid(i) - F.col("x"), 2) / (2 * F.col("h") * F.col("h")))).alias(f"k{i}")
          for i in range(points)])
    rows = sums.select("n", "lo", "hi", "h", F.explode(F.array(*[F.struct(F.lit(i).alias("j"), F.col(f"k{i}").alias("s"))
                                                                  for i in range(points)])).alias("g"))
    return rows.select(F.col("g.j").alias("j"), grid(F.col("g.j")).alias("x"),
                       (F.col("g.s") / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))).alias("density"))


def applicant_joint_density(spark: SparkSession, data_dir: str, points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density of income and card balance together, on a square grid over both ranges."""
    return joint_density(_applicants(spark, data_dir), "income", "balance", points) \
        .select("i", "j", F.col("x").alias("income"), F.col("y").alias("balance"), "density")


APPLICANT_JOINT_DENSITY_SQL = """
WITH p AS (SELECT income AS x, balance AS y FROM applicants WHERE income IS NOT NULL AND balance IS NOT NULL),
s AS (SELECT count(*) AS n, min(x) AS x0, max(x) AS x1, stddev_samp(x) * count(*) ** (-1.0 / 6) AS hx,
             min(y) AS y0, max(y) AS y1, stddev_samp(y) * count(*) ** (-1.0 / 6) AS hy FROM p),
g AS (SELECT i.range AS i, j.range AS j, x0 + i.range * (x1 - x0) / 99 AS income, y0 + j.range * (y1 - y0) / 99 AS balance, n, hx, hy
      FROM s, range(100) AS i, range(100) AS j)
SELECT i, j, income, balance,
       sum(exp(-0.5 * (((income - x) / hx) ** 2 + ((balance - y) / hy) ** 2))) / (2 * pi() * any_value(n) * any_value(hx) * any_value(hy)) AS density
FROM g, p GROUP BY i, j, income, balance
"""


def feature_correlation(spark: SparkSession, data_dir: str, cols: list[str] = NUMERIC) -> DataFrame:
    """Pearson correlation of every ordered column pair over complete rows (1 on the
    diagonal; NULL for a constant column). One aggregation computes every pair."""
    a = _applicants(spark, data_dir).select(*[F.col(c).cast("double") for c in cols]).dropna()
    aggs = []
    for i, x in enumerate(cols):
        for y in cols[i:]:
            aggs.append(F.covar_samp(x, y).alias(f"c_{x}_{y}"))
    m = a.agg(*aggs)
    rows = []
    for x in cols:
        for y in cols:
            i, k = sorted((cols.index(x), cols.index(y)))
            cxy = F.col(f"c_{cols[i]}_{cols[k]}")
            vx, vy = F.col(f"c_{x}_{x}"), F.col(f"c_{y}_{y}")
            corr = F.when((vx > 0) & (vy > 0), F.lit(1.0) if x == y else cxy / F.sqrt(vx * vy))
            rows.append(F.struct(F.lit(x).alias("col_a"), F.lit(y).alias("col_b"), corr.alias("corr")))
    return m.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# ------------------------------------------------------------------ DuckDB statements

APPLICANT_VALIDATION_SQL = """
SELECT applicant_id, len(errs) = 0 AS valid, errs AS errors FROM (
  SELECT applicant_id, list_filter([
    CASE WHEN coalesce(age BETWEEN 18 AND 99, false) THEN NULL ELSE 'age' END,
    CASE WHEN coalesce(education BETWEEN 5 AND 20, false) THEN NULL ELSE 'education' END,
    CASE WHEN coalesce(income >= 0, false) THEN NULL ELSE 'income' END,
    CASE WHEN coalesce(cards BETWEEN 1 AND 9, false) THEN NULL ELSE 'cards' END,
    CASE WHEN coalesce(trim(gender) IN ('Male', 'Female'), false) THEN NULL ELSE 'gender' END,
    CASE WHEN coalesce(student IN ('Yes', 'No'), false) THEN NULL ELSE 'student' END,
    CASE WHEN coalesce(married IN ('Yes', 'No'), false) THEN NULL ELSE 'married' END,
    CASE WHEN ethnicity IS NOT NULL THEN NULL ELSE 'ethnicity' END], lambda x: x IS NOT NULL) AS errs
  FROM applicants)
"""

APPLICANT_CATEGORY_ENCODING_SQL = """
WITH v AS (SELECT list_sort(list_distinct(list(gender))) AS g, list_sort(list_distinct(list(student))) AS s,
                  list_sort(list_distinct(list(married))) AS m, list_sort(list_distinct(list(ethnicity))) AS e,
                  list_sort(list_distinct(flatten([list(gender), list(student), list(married), list(ethnicity)]))) AS voc
           FROM applicants)
SELECT applicant_id,
       CASE WHEN gender IS NOT NULL THEN list_position(g, gender) - 1 END::INTEGER AS gender_code,
       CASE WHEN student IS NOT NULL THEN list_position(s, student) - 1 END::INTEGER AS student_code,
       CASE WHEN married IS NOT NULL THEN list_position(m, married) - 1 END::INTEGER AS married_code,
       CASE WHEN ethnicity IS NOT NULL THEN list_position(e, ethnicity) - 1 END::INTEGER AS ethnicity_code,
       list_transform(voc, lambda x: CASE WHEN x IN (gender, student, married, ethnicity) THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS multi_hot
FROM applicants, v
"""

BALANCE_QUARTILE_BINS_SQL = """
WITH q AS (SELECT quantile_cont(balance, 0.25) AS q1, quantile_cont(balance, 0.5) AS q2,
                  quantile_cont(balance, 0.75) AS q3 FROM applicants)
SELECT applicant_id, balance,
       CASE WHEN balance <= 0 THEN NULL WHEN balance <= q1 THEN 0 WHEN balance <= q2 THEN 1
            WHEN balance <= q3 THEN 2 ELSE 3 END::INTEGER AS bin, q1, q2, q3
FROM applicants, q
"""

INCOME_FEATURE_BANDS_SQL = """
SELECT person_id,
  CASE WHEN trim(native_country) IN ('Cambodia','China','Hong','India','Iran','Japan','Laos','Philippines','South','Taiwan','Thailand','Vietnam') THEN 'Asia'
       WHEN trim(native_country) IN ('Canada','United-States') THEN 'North America'
       WHEN trim(native_country) IN ('Columbia','Ecuador','El-Salvador','Guatemala','Honduras','Mexico','Nicaragua','Peru','Puerto-Rico') THEN 'South America'
       WHEN trim(native_country) IN ('Cuba','Dominican-Republic','Haiti','Jamaica','Trinadad&Tobago') THEN 'Pacific'
       WHEN trim(native_country) IN ('Hungary','Poland','Yugoslavia') THEN 'Eastern Europe'
       WHEN trim(native_country) IN ('England','France','Germany','Greece','Holand-Netherlands','Irland','Italy','Portugal','Scotland') THEN 'Western Europe'
       ELSE 'Rest' END AS region,
  CASE WHEN hours_per_week < 40 THEN '<40' WHEN hours_per_week = 40 THEN '40' ELSE '>40' END AS hours_band,
  CASE WHEN trim(income) = '>50K' THEN 1 ELSE 0 END::INTEGER AS label
FROM income_survey
"""

INCOME_EVENT_PROBABILITIES_SQL = """
WITH c AS (SELECT count(*) AS n, count(*) FILTER (WHERE capital_gain > 0) AS na,
                  count(*) FILTER (WHERE capital_loss > 0) AS nb,
                  count(*) FILTER (WHERE capital_gain > 0 AND capital_loss > 0) AS nab FROM income_survey)
SELECT n::BIGINT AS n, na / n AS p_gain, nb / n AS p_loss, nab / n AS p_both,
       CASE WHEN nb > 0 THEN nab / nb END AS p_gain_given_loss, CASE WHEN na > 0 THEN nab / na END AS p_loss_given_gain
FROM c
"""

APPLICANT_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count({c})::BIGINT AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
       min({c})::DOUBLE AS min, quantile_cont({c}, 0.25)::DOUBLE AS q25, quantile_cont({c}, 0.5)::DOUBLE AS q50,
       quantile_cont({c}, 0.75)::DOUBLE AS q75, max({c})::DOUBLE AS max FROM applicants""" for c in NUMERIC)

APPLICANT_HISTOGRAM_SQL = """
WITH v AS (SELECT income AS x FROM applicants WHERE income IS NOT NULL),
s AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi, ceil(2 * pow(count(*), 1.0 / 3))::INTEGER AS k FROM v),
b AS (SELECT least(floor((x - lo) / ((hi - lo) / k)), k - 1)::INTEGER AS bin FROM v, s),
c AS (SELECT bin, count(*) AS cnt FROM b GROUP BY bin),
g AS (SELECT unnest(range(0, k))::INTEGER AS bin FROM s)
SELECT g.bin, lo + g.bin * (hi - lo) / k AS lo, lo + (g.bin + 1) * (hi - lo) / k AS hi, coalesce(cnt, 0)::BIGINT AS count,
       coalesce(cnt, 0) / (n * (hi - lo) / k) AS density
FROM g LEFT JOIN c USING (bin), s
"""

APPLICANT_DENSITY_SQL = """
WITH v AS (SELECT income AS x FROM applicants WHERE income IS NOT NULL),
s AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi, stddev_samp(x) * pow(count(*), -0.2) AS h FROM v),
g AS (SELECT unnest(range(0, 100))::INTEGER AS j FROM s)
SELECT g.j, lo + g.j * (hi - lo) / 99 AS x,
       sum(exp(-pow(lo + g.j * (hi - lo) / 99 - v.x, 2) / (2 * h * h))) / (n * h * sqrt(2 * pi())) AS density
FROM g, v, s GROUP BY g.j, lo, hi, h, n
"""

_FC = ["income", "credit_limit", "rating", "cards", "age", "education", "balance"]
FEATURE_CORRELATION_SQL = "WITH d AS (SELECT * FROM applicants WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in _FC) + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN var_samp({a}) > 0 AND var_samp({b}) > 0 THEN "
    f"{'1.0' if a == b else f'covar_samp({a}, {b}) / sqrt(var_samp({a}) * var_samp({b}))'} END AS corr FROM d"
    for a in _FC for b in _FC)
