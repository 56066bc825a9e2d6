import pytest
from pyspark.sql import functions as F

from tessera.plans.applicants import SPLIT_DAY
from tessera.sources.tables import read_table
from tessera.streaming import credit_stream as S
from tests.oracle import duck

ERRORS_SQL = """
SELECT applicant_id, list_filter([CASE WHEN age BETWEEN 18 AND 99 THEN '' ELSE 'age' END,
  CASE WHEN education BETWEEN 5 AND 20 THEN '' ELSE 'education' END, CASE WHEN income >= 0 THEN '' ELSE 'income' END,
  CASE WHEN cards BETWEEN 1 AND 9 THEN '' ELSE 'cards' END, CASE WHEN student IN ('Yes', 'No') THEN '' ELSE 'student' END],
  lambda x: x <> '') FROM applicants WHERE applied_at >= TIMESTAMP '2025-07-01'
"""


def test_decisions_survive_restart_and_other_batches(spark, sf001, scratch):
    applicants = read_table(spark, sf001, "applicants")
    S.train_application_models(applicants.where(F.col("applied_at") < F.lit(SPLIT_DAY)), f"{scratch}/models")
    arrive = lambda part: applicants.where(F.pmod("applicant_id", F.lit(2)) == part).repartition(3).write.mode(
        "append").parquet(f"{scratch}/in")
    run = lambda: S.start_decisions(spark, f"{scratch}/in", f"{scratch}/models", f"{scratch}/out", f"{scratch}/ck",
                                    files_per_batch=2).awaitTermination()
    for part in (0, 1):     # the second run goes on where the first one stopped
        arrive(part)
        run()
    run()                   # nothing new has arrived
    got = {r.applicant_id: r for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert spark.read.parquet(f"{scratch}/out").count() == len(got)
    assert {i: r.errors for i, r in got.items()} == dict(duck(sf001, ERRORS_SQL)[1])
    for r in got.values():
        assert r.outcome == ("quarantine" if r.errors else "scored")
        if r.errors:
            assert r.predicted_rating is None and r.band is None and r.predicted_balance is None
        else:
            assert r.band == ("reject" if r.predicted_rating < 240 else "review" if r.predicted_rating < 299 else "accept")
    at_once = S.decide(applicants.where(F.col("applied_at") >= F.lit(SPLIT_DAY)), f"{scratch}/models")
    for r in at_once.collect():
        assert r.predicted_balance == pytest.approx(got[r.applicant_id].predicted_balance)


def test_models_beat_guessing_the_mean(spark, sf001):
    errors = {r.target: r for r in S.application_model_errors(spark, sf001).collect()}
    assert set(errors) == {"rating", "balance"}
    assert all(r.n > 0 and r.rmse < 0.9 * r.mean_rmse for r in errors.values())
