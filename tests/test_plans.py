"""Plan properties: no Python in the hot path, private fields never scanned, the salt never shown."""

import io
from contextlib import redirect_stdout

from coverlens.functions.privacy import draw_salt
from coverlens.plans import jobs
from coverlens.plans.context import open_batch


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_no_python_udf_and_pruned_scan(spark, built_tables):
    b = open_batch(spark, built_tables)
    plan = _plan(b.fact())
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert marker not in plan
    # The fact is built from the written public fields, so the landed tables are scanned for these alone.
    scan = [line for line in _plan(b.records()).splitlines() if "ReadSchema" in line and "identificacao" in line]
    assert scan
    for private in ("nome", "siape", "email", "memorial", "conclusao", "documentos", "processo_anterior_id"):
        assert all(private not in line for line in scan) and private not in plan


def test_salt_not_in_plan(spark, sf001):
    salt = draw_salt()
    df = jobs.anonymized_fact(spark, sf001, salt=salt)
    assert salt not in _plan(df)


def test_page_range_reaches_record_scan(spark, built_tables):
    plan = _plan(open_batch(spark, built_tables).records())
    assert "PushedFilters: [IsNotNull(snapshot_id), EqualTo(snapshot_id," in plan
    assert "GreaterThanOrEqual(page_id,30), LessThanOrEqual(page_id,30)" in plan


def test_no_pairing_joins_or_python_in_any_job(spark, data_dir):
    import inspect

    sf = f"{data_dir}/sf0.001"
    bad = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        plan = _plan(fn(spark, sf))
        hits = [m for m in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython") if m in plan]
        if hits:
            bad[name] = hits
    assert bad == {}
