"""Plan shape of the flagship report, stage by stage: no cartesian or
nested-loop joins, no row-at-a-time Python, and Arrow-batched Python only
where a manifest parser is needed."""

from __future__ import annotations

import os

import riskloom.session as session
from riskloom.operators import graph, licenses, manifests
from riskloom.plans import scoring

MODULES = [scoring, licenses, manifests, graph]


def test_flagship_stage_plans(spark, data_dir, monkeypatch):
    plans = []
    original = session.materialize

    def recording(df, label):
        plans.append((label, df._jdf.queryExecution().executedPlan().toString()))
        return original(df, label)

    for module in MODULES:
        monkeypatch.setattr(module, "materialize", recording)
    report = scoring.score_packages(spark, os.path.join(data_dir, "sf0.001"))
    plans.append(("report", report._jdf.queryExecution().executedPlan().toString()))
    assert len(plans) > 10
    for label, plan in plans:
        assert "CartesianProduct" not in plan, label
        assert "BroadcastNestedLoopJoin" not in plan, label
        assert "BatchEvalPython" not in plan, label
        if "ArrowEvalPython" in plan:
            assert label == "manifest_names", label
