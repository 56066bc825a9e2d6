"""Decisions on card applications as they arrive.

Two saved models are applied one after the other: the first predicts the rating, the second the card balance
from the same inputs and the predicted rating. Their preprocessing is saved with them. Scoring looks at one
application at a time, so neither the order of arrival nor the cut into batches changes a row, and the
file sink with its checkpoint loses and repeats nothing across a stop and restart.

The stream writes one folder per outcome: ``outcome=scored``, and ``outcome=quarantine`` for applications
that break a rule, with their errors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.plans.applicants import SPLIT_DAY
from tessera.plans.credit import RATING_INPUTS, REJECT_BELOW, REVIEW_BELOW, SEED, feature_stages, rating_pipeline
from tessera.session import scratch_path
from tessera.sources.tables import SCHEMAS, read_table, table_path

BALANCE_INPUTS = RATING_INPUTS + ["predicted_rating"]
RESULT_COLUMNS = ["applicant_id", "errors", "predicted_rating", "band", "predicted_balance"]


def application_errors() -> Column:
    """Names of the fields that break an intake rule, in a fixed order; a missing value breaks its rule."""
    rules = {
        "age": F.col("age").between(18, 99),
        "education": F.col("education").between(5, 20),
        "income": (F.col("income") >= 0) & ~F.isnan("income"),
        "cards": F.col("cards").between(1, 9),
        "student": F.col("student").isin("Yes", "No"),
    }
    broken = [F.when(~F.coalesce(kept, F.lit(False)), F.lit(name)) for name, kept in rules.items()]
    return F.array_compact(F.array(*broken))


def _without_features(df: DataFrame, inputs: list[str]) -> DataFrame:
    """Drop what :func:`feature_stages` adds, so that the next model can add its own."""
    return df.drop("features", "student_No", "student_Yes", *[f"z_{c}" for c in inputs])


def train_application_models(applications: DataFrame, folder: str) -> None:
    """Fit both models on applications without errors and with a known rating; save them under ``folder``."""
    known = applications.where((F.size(application_errors()) == 0) & (F.col("rating") > 0)).select(
        *RATING_INPUTS, "student", "rating", "balance").persist()
    rating = rating_pipeline().fit(known)
    balance = GBTRegressor(featuresCol="features", labelCol="balance", predictionCol="predicted_balance",
                           maxIter=30, maxDepth=4, stepSize=0.2, seed=SEED)
    rated = _without_features(rating.transform(known), RATING_INPUTS)
    rating.write().save(f"{folder}/rating")
    Pipeline(stages=feature_stages(BALANCE_INPUTS) + [balance]).fit(rated).write().save(f"{folder}/balance")
    known.unpersist()


def decide(applications: DataFrame, folder: str) -> DataFrame:
    """Errors, predicted rating, decision band and predicted balance of each application, by the models saved
    under ``folder``. Works on tables and on streams."""
    checked = applications.select("applicant_id", *RATING_INPUTS, "student", application_errors().alias("errors"))
    valid = F.size("errors") == 0
    # The models take no missing values, so rows with errors carry stand-ins; their predictions are dropped below.
    ready = checked.withColumns({**{c: F.when(valid, F.col(c)).otherwise(0) for c in RATING_INPUTS},
                                 "student": F.when(valid, F.col("student")).otherwise("No")})
    rated = _without_features(PipelineModel.load(f"{folder}/rating").transform(ready), RATING_INPUTS)
    scored = PipelineModel.load(f"{folder}/balance").transform(rated)
    band = (F.when(F.col("predicted_rating") < REJECT_BELOW, "reject")
            .when(F.col("predicted_rating") < REVIEW_BELOW, "review").otherwise("accept"))
    return scored.select("applicant_id", "errors", F.when(valid, F.col("predicted_rating")).alias("predicted_rating"),
                         F.when(valid, band).alias("band"),
                         F.when(valid, F.col("predicted_balance")).alias("predicted_balance"))


def start_decisions(spark: SparkSession, source: str, folder: str, out: str, checkpoint: str,
                    files_per_batch: int = 1000) -> StreamingQuery:
    """Decide on every application from the split day on in the Parquet files that ``source`` (a path or
    pattern) names, as far as they have arrived, and append the decisions to ``out``."""
    arriving = spark.readStream.schema(SCHEMAS["applicants"]).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    decided = decide(arriving.where(F.col("applied_at") >= F.lit(SPLIT_DAY)), folder)
    outcome = F.when(F.size("errors") == 0, "scored").otherwise("quarantine")
    return (decided.withColumn("outcome", outcome).writeStream.format("parquet").partitionBy("outcome")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out))


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "applicants").where(F.col("applied_at") < F.lit(SPLIT_DAY))


def credit_application_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the models on earlier applications, then decide on the later ones as a stream."""
    root = scratch_path(spark, "applications")
    train_application_models(_history(spark, data_dir), f"{root}/models")
    start_decisions(spark, f"{table_path(data_dir, 'applicants')}*", f"{root}/models", f"{root}/decisions",
                    f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/decisions").select(*RESULT_COLUMNS)


def application_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of predicted rating and balance on later applications, beside that of guessing the mean of the
    earlier ones."""
    known = (F.size(application_errors()) == 0) & (F.col("rating") > 0)
    means = _history(spark, data_dir).where(known).agg(F.avg("rating").alias("rating"), F.avg("balance").alias("balance")).first()
    actual = read_table(spark, data_dir, "applicants").where(known).select("applicant_id", "rating", "balance")
    both = credit_application_stream(spark, data_dir).join(actual, "applicant_id")
    rmse = lambda target, guess: F.sqrt(F.avg((F.col(target) - guess) ** 2))
    row = lambda target: F.struct(
        F.lit(target).alias("target"), F.count("*").alias("n"), rmse(target, F.col(f"predicted_{target}")).alias("rmse"),
        rmse(target, F.lit(means[target])).alias("mean_rmse"))
    return both.agg(F.array(row("rating"), row("balance")).alias("rows")).select(F.inline("rows"))
