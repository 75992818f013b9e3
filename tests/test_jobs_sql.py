"""Every job with DuckDB SQL stating its result gives exactly the SQL's rows on the sf0.01 tables."""

from __future__ import annotations

import pytest

from compare import describe, diff, duck
from ordertide.plans import feed, table
from ordertide.plans.oracles import oracle_queries

ORACLES = oracle_queries()


def _job(name):
    return getattr(feed, name, None) or getattr(table, name)


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, sf001, con, name):
    extra, missing = diff(_job(name)(spark, sf001), con, ORACLES[name])
    assert not extra and not missing, describe(extra, missing)


SCANNED = [
    "rank_versions",
    "order_version_history",
    "status_transition_counts",
    "late_version_arrivals",
    "user_update_sessions",
    "table_changes_per_batch",
    "offset_gap_report",
    "hourly_updates_stream",
]


@pytest.mark.parametrize("name", SCANNED)
def test_finely_cut_scans_match_sql(spark, sf001, con, name):
    # With 61 ranges the busiest orders, users and topic partitions each go through several.
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "61")
    try:
        extra, missing = diff(_job(name)(spark, sf001), con, ORACLES[name])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert not extra and not missing, describe(extra, missing)
