"""Physical plans stay on the JVM: no Python UDF node in any report's plan."""

from __future__ import annotations

import inspect

import pytest

from loanlens.jobs import logs, playbooks, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

JOBS = [
    fn
    for module in (reports, playbooks, logs)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__ and not name.startswith("_")
]


@pytest.mark.parametrize("job", JOBS, ids=[f"{j.__module__.rsplit('.', 1)[-1]}.{j.__name__}" for j in JOBS])
def test_plan_has_no_python_evaluation(spark, small_dir, job, capsys):
    job(spark, small_dir).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "Scan" in plan or "LocalTableScan" in plan or "Subquery" in plan
    assert not [node for node in PYTHON_NODES if node in plan]


def test_scans_prune_columns_and_push_filters(spark, small_dir, capsys):
    reports.seasonal_volume(spark, small_dir).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<application_date:date>" in plan
    assert "PushedFilters: [IsNotNull(application_date)]" in plan
