"""Checks on physical plans: shuffles, partial limits and where Python runs."""

from __future__ import annotations

from tessera.operators import meters as ops
from tessera.session import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_meter_report_is_one_shuffle(spark, sf0001):
    report = ops.shift_report(ops.merged_hours(read_table(spark, sf0001, "meter_load")))
    assert _plan(report).count("Exchange") == 1
