"""Plan checks: the batch jobs run without Python UDFs, cartesian products or unpartitioned windows."""

from __future__ import annotations

import contextlib
import io

import pytest

from cardsentry.plans import tables

BATCH_JOBS = (
    "locked_card_registry",
    "locked_card_alerts",
    "locked_card_blocklist_alerts",
    "customer_window_counts",
    "excessive_alerts",
    "scam_alerts",
    "scam_alerts_arrival_clock",
    "all_alerts",
    "customer_alert_summary",
    "alert_counts_by_hour",
    "atm_alert_counts",
    "locked_card_exposure",
    "lock_customer_mismatch",
    "redelivered_transactions",
    "arrival_delay_quantiles",
    "decode_quality_by_hour",
    "excessive_threshold_sweep",
    "scam_pair_details",
    "profile_alert_counts",
    "rule_overlap_report",
    "message_backfill_alerts",
    "log_replay_alerts",
)

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_plan_stays_in_the_jvm_and_partitioned(spark, data_root, name):
    plan = _plan(getattr(tables, name)(spark, f"{data_root}/sf0.001"))
    for node in FORBIDDEN:
        assert node not in plan, node
    for line in plan.splitlines():
        if line.strip().lstrip("+-: ").startswith("Window ["):
            assert "], [], [" not in line, line


def test_parquet_scans_prune_columns(spark, data_root):
    plan = _plan(tables.excessive_alerts(spark, f"{data_root}/sf0.001"))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("amount" not in s and "atmId" not in s for s in schemas)
