"""Jobs whose results follow from rules rather than from one SQL statement."""

from __future__ import annotations

import pytest

from tessera.plans import meter_reviews


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_next_day_plan_keeps_the_load_and_never_costs_more(spark, data_root, scale):
    plan = meter_reviews.next_day_shift_plan(spark, f"{data_root}/{scale}").toPandas()
    assert len(plan) and not plan.duplicated(["meter_id", "ts"]).any()
    assert (plan[["forecast", "heuristic_load", "optimal_load"]] >= -1e-9).all(axis=None)
    for column in ("forecast", "heuristic_load", "optimal_load"):
        plan[f"{column}_cost"] = plan[column] * plan["price"]
    total = plan.groupby("meter_id").sum(numeric_only=True)
    assert total["heuristic_load"].values == pytest.approx(total["forecast"].values)
    assert total["optimal_load"].values == pytest.approx(total["forecast"].values)
    assert (total["optimal_load_cost"] <= total["heuristic_load_cost"] + 1e-6).all()
    assert (total["heuristic_load_cost"] <= total["forecast_cost"] + 1e-6).all()
