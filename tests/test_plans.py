"""Plan shape of every batch job: no Python evaluation per row, no cartesian
products, and no single-partition step over event rows."""

from __future__ import annotations

import inspect

import pytest

from threatflow.plans import batch

# Single-partition steps that only see already-reduced data: global
# aggregates over partial results (the inferred schema, the list of consumer
# groups, one row per threshold).
BOUNDED_SINGLE_PARTITION = {"inferred_value_schema", "consumer_lag", "alert_threshold_sweep"}
HELPERS = {"topic_events", "resolve_start", "tail_positions"}
# These number rows through a checkpoint (an action while planning).
ACTING = {"dashboard_event_table", "score_series", "ip_frequencies"}
# These work in rounds, each of them an action.
ACTING |= {"address_risk", "attack_networks", "coordinated_addresses"}

JOBS = sorted(
    name
    for name, fn in inspect.getmembers(batch, inspect.isfunction)
    if fn.__module__ == batch.__name__ and not name.startswith("_") and name not in HELPERS | ACTING
)


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, small_dir, name):
    plan = getattr(batch, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert node not in plan, node
    if name not in BOUNDED_SINGLE_PARTITION:
        assert "SinglePartition" not in plan
        assert "BroadcastNestedLoopJoin" not in plan
