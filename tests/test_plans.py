"""Physical-plan checks: every question stays in the JVM and never pairs rows wholesale."""

import inspect

import pytest

from panelstat.plans import cohorts, correlations, distributions, interchange, probabilities, profile, quality, report, sampling

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _questions():
    out = []
    for module in (cohorts, correlations, distributions, interchange, probabilities, profile, quality, report, sampling):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params == ["spark", "folder"]:
                out.append((f"{module.__name__.rsplit('.', 1)[1]}.{name}", fn))
    return sorted(out)


@pytest.mark.parametrize("name,fn", _questions())
def test_plan_has_no_python_or_pairing(name, fn, spark, sf0001):
    plan = fn(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert not [w for w in FORBIDDEN if w in plan], name


def test_profile_scan_is_pruned_and_filtered(spark, sf0001):
    plan = probabilities.source_event_probabilities(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ano), GreaterThanOrEqual(ano,2000)" in plan
    assert "loaded_at" not in plan and "coal_electricity" not in plan


def test_fences_are_computed_once(spark, sf0001):
    for question in (cohorts.top20_renewable_box_summary, cohorts.top20_renewable_outliers):
        plan = question(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Scan parquet") <= 12, question.__name__


def test_command_line_runs_a_question(spark, sf0001):
    from panelstat.cli import main, questions
    from panelstat.session import new_run_folder

    assert len(questions()) >= 70
    out = f"{new_run_folder(spark, 'test-cli')}/out"
    main(["population_size", "--tables", sf0001, "--out", out])
    assert spark.read.parquet(out).first()["n_total"] > 0
