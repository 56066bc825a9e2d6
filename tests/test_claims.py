import pytest

from tessera.plans import claims as C
from tests.oracle import assert_same

CASES = [
    (C.claim_turnaround_by_partner, C.CLAIM_TURNAROUND_BY_PARTNER_SQL, ["language", "trip_type", "partner"]),
    (C.claim_turnaround_by_language, C.CLAIM_TURNAROUND_BY_LANGUAGE_SQL, ["language"]),
    (C.claim_turnaround_change, C.CLAIM_TURNAROUND_CHANGE_SQL, ["language", "trip_type"]),
    (C.claim_turnaround_box, C.CLAIM_TURNAROUND_BOX_SQL, ["language", "trip_type"]),
    (C.legal_case_duration, C.LEGAL_CASE_DURATION_SQL, ["language"]),
    (C.legal_duration_percentiles, C.LEGAL_DURATION_PERCENTILES_SQL, ["language", "p"]),
    (C.legal_cost_share_quartiles, C.LEGAL_COST_SHARE_QUARTILES_SQL, None),
    (C.legal_reviews_yearly_change, C.LEGAL_REVIEWS_YEARLY_CHANGE_SQL, ["year"]),
    (C.max_accepted_legal_amount, C.MAX_ACCEPTED_LEGAL_AMOUNT_SQL, None),
    (C.claims_in_amount_range, C.CLAIMS_IN_AMOUNT_RANGE_SQL, None),
    (C.review_match_rate, C.REVIEW_MATCH_RATE_SQL, None),
    (C.undisrupted_claim_count, C.UNDISRUPTED_CLAIM_COUNT_SQL, None),
    (C.strike_free_bad_weather_claims, C.STRIKE_FREE_BAD_WEATHER_CLAIMS_SQL, ["claim_id", "review_id"]),
    (C.peak_language_year, C.PEAK_LANGUAGE_YEAR_SQL, ["year"]),
    (C.amount_correlation_by_language, C.AMOUNT_CORRELATION_BY_LANGUAGE_SQL, ["language"]),
    (C.claim_partners, C.CLAIM_PARTNERS_SQL, ["partner"]),
    (C.similar_claims, C.SIMILAR_CLAIMS_SQL, ["main_payout_id", "similar_payout_id"]),
    (C.similar_claim_summary, C.SIMILAR_CLAIM_SUMMARY_SQL, ["main_claim_id"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_claim_reports_match_sql(spark, request, fn, sql, key, which):
    data_dir = request.getfixturevalue(which)
    assert_same(fn(spark, data_dir), data_dir, sql, key)


def test_turnaround_csv_export(spark, sf0001, scratch):
    out = f"{scratch}/turnaround"
    df = C.claim_turnaround_by_partner(spark, sf0001, export_to=out)
    back = spark.read.option("header", True).csv(out)
    assert back.count() == df.count()
    assert back.columns == df.columns
