import datetime as dt

import pytest

from tessera.plans import claim_flow as C
from tests.oracle import assert_same

CASES = [
    (C.claim_outcomes_by_partner, C.CLAIM_OUTCOMES_BY_PARTNER_SQL, ["partner"]),
    (C.claim_review_backlog, C.CLAIM_REVIEW_BACKLOG_SQL, ["language", "day"]),
    (C.claim_turnaround_by_month, C.CLAIM_TURNAROUND_BY_MONTH_SQL, ["language", "month"]),
    (C.claimant_groups, C.CLAIMANT_GROUPS_SQL, ["claim_id"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_reports_match_sql(spark, request, fn, sql, key, which):
    data_dir = request.getfixturevalue(which)
    assert assert_same(fn(spark, data_dir), data_dir, sql, key) > 0


def test_claimants_linked_through_a_chain(spark, scratch):
    """Forty claims in a chain of shared accounts, one claim alone, and payouts that must not link anything."""
    at = dt.datetime(2025, 1, 1)
    spark.createDataFrame([(i, 10.0) for i in range(1, 42)] + [(50, None)], "claim_id long, amount double").write.parquet(
        f"{scratch}/claims.parquet")
    paid = [(i, f"A {i}") for i in range(1, 41)] + [(i + 1, f"A{i}") for i in range(1, 40)]
    paid += [(41, "B"), (50, None), (50, ""), (99, "B"), (99, "A1")]
    spark.createDataFrame([(n, c, a, at) for n, (c, a) in enumerate(paid)],
                          "payout_id long, claim_id long, account string, paid_at timestamp_ntz").write.parquet(
        f"{scratch}/payouts.parquet")
    got = {r.claim_id: tuple(r)[1:] for r in C.claimant_groups(spark, scratch).collect()}
    assert got == {**{i: (1, 40, 40, 400.0) for i in range(1, 41)}, 41: (41, 1, 1, 10.0)}


def test_only_claims_with_several_accounts_link_accounts(spark, scratch, monkeypatch):
    """Thirty claims share one account and five another; one claim was paid to both."""
    spark.createDataFrame([(i, 1.0) for i in range(1, 36)], "claim_id long, amount double").write.parquet(f"{scratch}/claims.parquet")
    paid = [(i, "A") for i in range(1, 31)] + [(i, "B") for i in range(30, 36)]
    spark.createDataFrame([(n, c, a, dt.datetime(2025, 1, 1)) for n, (c, a) in enumerate(paid)],
                          "payout_id long, claim_id long, account string, paid_at timestamp_ntz").write.parquet(
        f"{scratch}/payouts.parquet")
    searched, search = [], C.connected_components
    monkeypatch.setattr(C, "connected_components", lambda s, edges, nodes: searched.append(nodes.count()) or search(s, edges, nodes))
    assert {tuple(r)[1:] for r in C.claimant_groups(spark, scratch).collect()} == {(1, 35, 2, 35.0)}
    assert searched == [2]
