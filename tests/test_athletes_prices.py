import pytest

from tessera.plans import athletes as A
from tessera.plans import spot_prices as S
from tests.oracle import assert_same

CASES = [
    (A.athlete_missingness, A.ATHLETE_MISSINGNESS_SQL, A.GROUP),
    (A.athlete_median_imputation, A.ATHLETE_MEDIAN_IMPUTATION_SQL, None),
    (A.athlete_bmi_dispersion, A.ATHLETE_BMI_DISPERSION_SQL, ["sport", "sex", "year"]),
    (S.monthly_price_growth, S.MONTHLY_PRICE_GROWTH_SQL, ["instrument", "month"]),
    (S.price_trend_forecast, S.PRICE_TREND_FORECAST_SQL, ["instrument", "month"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_reports_match_sql(spark, request, fn, sql, key, which):
    data_dir = request.getfixturevalue(which)
    assert_same(fn(spark, data_dir), data_dir, sql, key)
