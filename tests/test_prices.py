"""Price periods and due price changes against plain-Python folds over every feed row."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from shelfspark.plans import feed_jobs

from .conftest import sf_dir
from .test_feed import feed_rows, first, model_price


def valid_date(text):
    try:
        return dt.datetime.strptime(text, "%Y%m%d").date() if text and len(text) == 8 and text.isdigit() else None
    except ValueError:
        return None


def dated(folder):
    """Counting rows with a valid header date, in arrival order."""
    rows = [r for r in feed_rows(folder)
            if valid_date(r["m182"]) and r["a001"] is not None and r["b012"] is not None
            and first(r["productidentifier"], lambda x: x["b221"] in ("15", "03", "02"))
            and first(r["title"], lambda x: x["b202"] == "01")]
    return sorted(rows, key=lambda r: (r["archive"], r["feed_file"], r["position"]))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_history(spark, scale):
    days = {}
    for row in dated(sf_dir(scale)):
        days.setdefault(row["a001"], {}).setdefault(valid_date(row["m182"]), model_price(row, row["m182"])[0])
    want = set()
    for record, known in days.items():
        periods = []
        for day in sorted(known):
            if not periods or periods[-1][1] != known[day]:
                periods.append((day, known[day]))
        for (day, price), (end, _) in zip(periods, [*periods[1:], (None, None)], strict=True):
            want.add((record, day, end, price))
    got = [tuple(r) for r in feed_jobs.price_history(spark, sf_dir(scale)).collect()]
    assert len(got) == len(want) and set(got) == want
    assert len(want) > len(days)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("as_of", ["20250101", "20240301"])
def test_due_price_changes(spark, scale, as_of):
    held = {}
    for row in dated(sf_dir(scale)):
        if row["m182"] <= as_of and (row["a001"] not in held or row["m182"] > held[row["a001"]]["m182"]):
            held[row["a001"]] = row
    want = set()
    for record, row in held.items():
        (old, _, _, old_tax), (new, _, _, new_tax) = model_price(row, row["m182"]), model_price(row, as_of)
        if (old, old_tax) != (new, new_tax):
            want.add((record, valid_date(row["m182"]), old, old_tax, new, new_tax))
    got = [tuple(r) for r in feed_jobs.due_price_changes(spark, sf_dir(scale), as_of).collect()]
    assert len(got) == len(want) and set(got) == want and want


def test_a_record_with_very_many_rows_is_spread_over_tasks(spark, capsys):
    """Rows are dealt by record and date before any step that takes a record as a whole."""
    feed_jobs.price_history(spark, sf_dir("sf0.001")).explain()
    plan = capsys.readouterr().out
    assert re.search(r"hashpartitioning\(record_id#\d+, feed_date#\d+", plan)
    assert "partial_min" in plan
