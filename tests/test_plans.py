"""Physical plan shapes that keep the jobs fast on a large catalog.

Each check reads the plan Spark prints for ``explain()``: where data is
shuffled, where Python runs, and what reaches the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from shelfspark.operators import normalize
from shelfspark.plans import catalog_jobs, delta_jobs, feed_jobs
from shelfspark.sources.tables import read_table

from .conftest import sf_dir

NOW = dt.datetime(2030, 5, 17, 8, 30)
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_feed_projection_has_no_shuffle_and_no_python(spark, capsys):
    raw = read_table(spark, sf_dir("sf0.001"), "onix_products")
    plan = plan_text(normalize.normalize_products(raw, "20240615", NOW), capsys)
    assert "Exchange" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_deletion_notices_pick_newest_rows_by_aggregate(spark, capsys):
    plan = plan_text(feed_jobs.deletion_notices(spark, sf_dir("sf0.001"), now=NOW), capsys)
    assert "partial_min_by" in plan
    assert "Window" not in plan


def test_product_groups_are_broadcast(spark, capsys):
    plan = plan_text(catalog_jobs.assign_categories(spark, sf_dir("sf0.001")), capsys)
    assert "BroadcastHashJoin" in plan


def test_watermark_filter_reaches_the_scan(spark, capsys):
    since = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    plan = plan_text(delta_jobs.changed_since(spark, sf_dir("sf0.001"), since), capsys)
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "GreaterThan(updated_at," in scan
    assert "ReadSchema: struct<record_id:string,updated_at:timestamp>" in scan


def test_delta_actions_stay_in_the_jvm(spark, capsys):
    plan = plan_text(delta_jobs.export_delta_actions(spark, sf_dir("sf0.001"), since=dt.datetime(2024, 1, 1)), capsys)
    assert not any(node in plan for node in PYTHON_NODES)
