"""Credit models on the applicant table: feature table, boosted rating model, cascade
scoring of limits, cross-validation, importances, ensembles, a balance-class model
and a robust kernel regression.

Applicants before the split day train the models, later ones test them. Every fitted
preprocessing step is part of the saved ``PipelineModel``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, OneVsRest
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (DecisionTreeRegressor, GBTRegressor, LinearRegression,
                                   RandomForestRegressor)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.boosting import cross_validated_boosting
from tessera.operators.ml import (PopulationStandardScaler, balanced_folds, confusion_matrix, multiclass_report,
                                  random_fourier_features, regression_metrics)
from tessera.plans.applicants import SPLIT_DAY, balance_bin, quartile_table
from tessera.session import scratch_path
from tessera.sources.tables import read_table

RATING_INPUTS = ["income", "cards", "age", "education"]
FEATURE_NAMES = RATING_INPUTS + ["student_No", "student_Yes"]
WIDE_INPUTS = ["income", "credit_limit", "rating", "cards", "age", "education"]
REJECT_BELOW, REVIEW_BELOW = 240.0, 299.0
SEED = 7


def usable(a: DataFrame, need_rating: bool = False) -> DataFrame:
    ok = (F.col("income").isNotNull() & F.col("age").between(18, 99) & F.col("education").between(5, 20)
          & F.col("student").isin("Yes", "No"))
    if need_rating:
        ok = ok & F.col("rating").isNotNull() & (F.col("rating") > 0)
    return a.where(ok)


def _split(a: DataFrame) -> tuple[DataFrame, DataFrame]:
    return a.where(F.col("applied_at") < F.lit(SPLIT_DAY)), a.where(F.col("applied_at") >= F.lit(SPLIT_DAY))


def _applicants(spark, data_dir):
    return read_table(spark, data_dir, "applicants")


def feature_stages(numeric: list[str], out: str = "features") -> list:
    """Student flags, population z-scores of ``numeric`` (fitted on the fit rows) and the
    assembled vector ``[z..., student_No, student_Yes]``."""
    flags = SQLTransformer(statement="SELECT *, CAST(student = 'No' AS DOUBLE) AS student_No, "
                                     "CAST(student = 'Yes' AS DOUBLE) AS student_Yes FROM __THIS__")
    zs = [f"z_{c}" for c in numeric]
    scaler = PopulationStandardScaler(inputCols=numeric, outputCols=zs)
    return [flags, scaler, VectorAssembler(inputCols=zs + ["student_No", "student_Yes"], outputCol=out)]


def rating_pipeline() -> Pipeline:
    gbt = GBTRegressor(featuresCol="features", labelCol="rating", predictionCol="predicted_rating",
                       maxIter=30, maxDepth=4, stepSize=0.2, seed=SEED)
    return Pipeline(stages=feature_stages(RATING_INPUTS) + [gbt])


# ------------------------------------------------------------------ feature table

def credit_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised income, cards, age and education (scaling fitted on training
    applicants) and the one-hot student flag, as an array per usable applicant."""
    a = usable(_applicants(spark, data_dir)).withColumn(
        "split", F.when(F.col("applied_at") < F.lit(SPLIT_DAY), "train").otherwise("test"))
    model = Pipeline(stages=feature_stages(RATING_INPUTS)).fit(a.where(F.col("split") == "train"))
    out = model.transform(a)
    return out.select("applicant_id", "split", vector_to_array("features").alias("features"))


CREDIT_FEATURE_TABLE_SQL = """
WITH u AS (SELECT * FROM applicants WHERE income IS NOT NULL AND age BETWEEN 18 AND 99
             AND education BETWEEN 5 AND 20 AND student IN ('Yes', 'No')),
s AS (SELECT avg(income) mi, stddev_pop(income) si, avg(cards) mc, stddev_pop(cards) sc, avg(age) ma, stddev_pop(age) sa,
             avg(education) me, stddev_pop(education) se FROM u WHERE applied_at < TIMESTAMP '2025-07-01')
SELECT applicant_id, CASE WHEN applied_at < TIMESTAMP '2025-07-01' THEN 'train' ELSE 'test' END AS split,
       [CASE WHEN si = 0 THEN 0 ELSE (income - mi) / si END, CASE WHEN sc = 0 THEN 0 ELSE (cards - mc) / sc END,
        CASE WHEN sa = 0 THEN 0 ELSE (age - ma) / sa END, CASE WHEN se = 0 THEN 0 ELSE (education - me) / se END,
        CASE WHEN student = 'No' THEN 1.0 ELSE 0.0 END, CASE WHEN student = 'Yes' THEN 1.0 ELSE 0.0 END]::DOUBLE[] AS features
FROM u, s
"""


# ------------------------------------------------------------------ rating model

def train_rating_model(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, DataFrame]:
    a = usable(_applicants(spark, data_dir), need_rating=True)
    train, test = _split(a)
    return rating_pipeline().fit(train), test


def credit_rating_training(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the boosted rating model on early applicants, save it with its preprocessing,
    reload it and predict the later applicants with the reloaded model."""
    model, test = train_rating_model(spark, data_dir)
    path = model_dir or scratch_path(spark, "rating-model")
    model.write().save(path)
    loaded = PipelineModel.load(path)
    return loaded.transform(test).select("applicant_id", "rating", "predicted_rating")


def credit_rating_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE, RMSE, R2 and residual standard error of the rating model on test applicants."""
    return regression_metrics(credit_rating_training(spark, data_dir), "rating", "predicted_rating")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each named input of the fitted rating model (sums to 1)."""
    model, _ = train_rating_model(spark, data_dir)
    imp = model.stages[-1].featureImportances.toArray().tolist()
    return spark.createDataFrame(list(zip(FEATURE_NAMES, imp)), "feature string, importance double")


def credit_cross_validation(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """RMSE of the rating model per fold (each fitted on the other folds, preprocessing
    included), then fold 0 with the mean RMSE and twice the sample std in ``spread``."""
    a = usable(_applicants(spark, data_dir), need_rating=True)
    train, _ = _split(a)
    f = balanced_folds(train, folds, SEED, "applicant_id").withColumn("fold", F.col("fold") - 1).persist()
    sizes = dict(f.groupBy("fold").count().collect())
    *prepare, gbt = rating_pipeline().getStages()
    scores = cross_validated_boosting(f, "fold", folds, prepare, gbt, [{}])[0]
    rows = [(k + 1, sizes[k], float(rmse)) for k, rmse in enumerate(scores)]
    f.unpersist()
    res = spark.createDataFrame(rows, "fold int, n long, rmse double")
    summary = res.agg(F.lit(0).alias("fold"), F.lit(None).cast("long").alias("n"), F.avg("rmse").alias("rmse"),
                      (2 * F.stddev_samp("rmse")).alias("spread"))
    return res.withColumn("spread", F.lit(None).cast("double")).unionByName(summary)


def credit_limit_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascade: predict rating, band it (reject below 240, review below 299, else accept),
    then predict the credit limit from the inputs and the predicted rating."""
    a = usable(_applicants(spark, data_dir))
    train = usable(_applicants(spark, data_dir), need_rating=True).where(F.col("applied_at") < F.lit(SPLIT_DAY)).persist()
    limit_stages = feature_stages(RATING_INPUTS + ["rating_in"], "limit_features") + [
        GBTRegressor(featuresCol="limit_features", labelCol="credit_limit", predictionCol="predicted_limit",
                     maxIter=30, maxDepth=4, stepSize=0.2, seed=SEED)]
    # The two models are independent, so their fits run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=2) as pool:
        f1 = pool.submit(rating_pipeline().fit, train)
        f2 = pool.submit(Pipeline(stages=limit_stages).fit, train.withColumn("rating_in", F.col("rating").cast("double")))
        first, second = f1.result(), f2.result()
    train.unpersist()
    scored = first.transform(a).drop("features", "student_No", "student_Yes", *[f"z_{c}" for c in RATING_INPUTS])
    band = (F.when(F.col("predicted_rating") < REJECT_BELOW, "reject")
            .when(F.col("predicted_rating") < REVIEW_BELOW, "review").otherwise("accept"))
    scored = scored.withColumn("band", band).withColumn("rating_in", F.col("predicted_rating"))
    return second.transform(scored).select("applicant_id", "predicted_rating", "band", "predicted_limit")


# ------------------------------------------------------------------ balance models

def _wide_usable(spark, data_dir) -> DataFrame:
    return usable(_applicants(spark, data_dir)).where(F.col("rating").isNotNull())


def ensemble_regression(spark: SparkSession, data_dir: str, bags: int = 10) -> DataFrame:
    """Card balance of later applicants predicted by an unweighted vote of a linear model,
    a random forest and boosted trees, and by a bag of ``bags`` trees on bootstrap samples."""
    a = _wide_usable(spark, data_dir)
    train, test = _split(a)
    prep = Pipeline(stages=feature_stages(WIDE_INPUTS)).fit(train)
    tr, te = prep.transform(train).select("applicant_id", "features", "balance"), prep.transform(test)
    tr = tr.withColumn("balance", F.col("balance").cast("double")).persist()
    members = [LinearRegression(labelCol="balance"), RandomForestRegressor(labelCol="balance", numTrees=50, seed=SEED),
               GBTRegressor(labelCol="balance", maxIter=30, maxDepth=4, seed=SEED)]
    out = te.select("applicant_id", "balance", "features")
    vote, bag = F.lit(0.0), F.lit(0.0)
    for i, est in enumerate(members):
        out = est.setPredictionCol(f"_v{i}").fit(tr).transform(out)
        vote = vote + F.col(f"_v{i}")
    for i in range(bags):
        sample = tr.sample(withReplacement=True, fraction=1.0, seed=SEED + i)
        out = DecisionTreeRegressor(labelCol="balance", maxDepth=6, seed=SEED, predictionCol=f"_b{i}").fit(sample).transform(out)
        bag = bag + F.col(f"_b{i}")
    res = out.select("applicant_id", "balance", (vote / len(members)).alias("pred_voting"), (bag / bags).alias("pred_bagging"))
    return res


def balance_quartile_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees (10 rounds, depth 3; one-vs-rest over four classes) predicting an
    applicant's balance quartile class from the other applicant columns."""
    a = _applicants(spark, data_dir)
    q = quartile_table(a)
    binned = a.withColumn("_one", F.lit(1)).join(q.withColumn("_one", F.lit(1)), "_one").withColumn("bin", balance_bin())
    rows = binned.where(F.col("bin").isNotNull() & F.col("income").isNotNull() & F.col("rating").isNotNull()
                        & F.col("age").between(18, 99) & F.col("education").between(5, 20))
    train, test = _split(rows)
    clf = OneVsRest(classifier=GBTClassifier(maxIter=10, maxDepth=3, seed=SEED), labelCol="label",
                    featuresCol="features", predictionCol="pred")
    model = Pipeline(stages=feature_stages(WIDE_INPUTS) + [clf]).fit(train.withColumn("label", F.col("bin").cast("double")))
    out = model.transform(test)
    return out.select("applicant_id", "bin", F.col("pred").cast("int").alias("predicted"))


def balance_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Macro and micro precision and recall of the balance-class model on test applicants."""
    return multiclass_report(balance_quartile_classifier(spark, data_dir), "bin", "predicted")


def balance_class_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many test applicants of each balance class were predicted to be in each class."""
    return confusion_matrix(balance_quartile_classifier(spark, data_dir), "bin", "predicted")


def kernel_regression(spark: SparkSession, data_dir: str, gamma: float = 0.1, components: int = 200) -> DataFrame:
    """Balance regressed with a Huber loss on random Fourier features of the standardised
    inputs (an RBF kernel approximation standing in for support vector regression)."""
    a = _applicants(spark, data_dir).where(F.col("income").isNotNull() & F.col("rating").isNotNull()
                                           & F.col("age").between(18, 99) & F.col("education").between(5, 20))
    train, test = _split(a)
    zs = [f"z_{c}" for c in WIDE_INPUTS]
    scaler = PopulationStandardScaler(inputCols=WIDE_INPUTS, outputCols=zs).fit(train)
    rff = lambda df: scaler.transform(df).withColumn(
        "features", random_fourier_features(F.array(*zs), len(zs), gamma, components, SEED)).withColumn(
        "balance_d", F.col("balance").cast("double"))
    model = LinearRegression(labelCol="balance_d", loss="huber", regParam=1e-4, maxIter=200).fit(rff(train))
    out = model.transform(rff(test))
    return out.select("applicant_id", "balance", F.col("prediction").alias("predicted"))


def kernel_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression_metrics(kernel_regression(spark, data_dir), "balance", "predicted").select("rmse", "r2")
