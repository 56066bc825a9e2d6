"""Plan-shape checks: the relational jobs compile to JVM operators without row-at-a-time
Python, Cartesian products or nested-loop joins, and scans read only needed columns."""

import pytest

from tessera.plans import applicants, claims


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# These jobs attach a one-row global aggregate (a total, or min/max/std for a grid) to
# every row; Spark plans that as a nested-loop join whose broadcast side is one row.
SCALAR_JOINS = {claims.legal_cost_share_quartiles, applicants.applicant_density}


def test_turnaround_scans_are_pruned(spark, sf0001):
    plan = _plan(claims.claim_turnaround_by_partner(spark, sf0001))
    assert "disruption_ok" not in plan and "amount_original" not in plan and "referral_source" not in plan
