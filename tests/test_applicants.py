import pytest

from tessera.plans import applicants as A
from tessera.plans import runs as R
from tests.oracle import assert_same

CASES = [
    (A.applicant_validation, A.APPLICANT_VALIDATION_SQL, ["applicant_id"]),
    (A.applicant_category_encoding, A.APPLICANT_CATEGORY_ENCODING_SQL, ["applicant_id"]),
    (A.balance_quartile_bins, A.BALANCE_QUARTILE_BINS_SQL, ["applicant_id"]),
    (A.income_feature_bands, A.INCOME_FEATURE_BANDS_SQL, ["person_id"]),
    (A.income_event_probabilities, A.INCOME_EVENT_PROBABILITIES_SQL, None),
    (A.applicant_describe, A.APPLICANT_DESCRIBE_SQL, ["column"]),
    (A.applicant_histogram, A.APPLICANT_HISTOGRAM_SQL, ["bin"]),
    (A.applicant_density, A.APPLICANT_DENSITY_SQL, ["j"]),
    (A.feature_correlation, A.FEATURE_CORRELATION_SQL, ["col_a", "col_b"]),
    (R.training_metric_history, R.TRAINING_METRIC_HISTORY_SQL, ["run_id", "metric"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_applicant_jobs_match_sql(spark, request, fn, sql, key, which):
    data_dir = request.getfixturevalue(which)
    assert_same(fn(spark, data_dir), data_dir, sql, key)


def test_validation_quarantine(spark, odd_dir, scratch):
    out = A.applicant_validation(spark, odd_dir, quarantine=f"{scratch}/bad")
    bad = spark.read.parquet(f"{scratch}/bad")
    assert bad.count() == out.where("NOT valid").count()
