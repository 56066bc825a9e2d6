import datetime as dt

import pytest

from tessera.plans import risk


def test_later_returns_leave_value_at_risk_alone(spark):
    day = dt.date(2024, 1, 1)
    rows = [("A", day + dt.timedelta(i), None if i == 0 else ((i * 37) % 11 - 5) / 100) for i in range(30)]
    schema = "ticker string, day date, r double"
    known = lambda rows: {r.day: r.value_at_risk for r in risk.value_at_risk(spark.createDataFrame(rows, schema), 5).collect()}
    whole, early = known(rows), known(rows[:20])
    assert len(whole) == 24 and len(early) == 14
    assert all(whole[d] == v for d, v in early.items())
