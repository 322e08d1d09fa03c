"""Removal of repeated rows: what stays, and where the work is done."""

from __future__ import annotations

import re

from storepulse.operators.dedupe import drop_repeats


def test_copies_are_removed_after_the_shuffle_only(spark):
    """A scan task must not hold its rows to find copies among them."""
    rows = [(1, "a", None), (1, "a", None), (1, None, 2.0), (2, "a", None), (1, "a", 0.5)]
    df = spark.createDataFrame(rows, "k long, `a.b` string, x double")
    assert sorted(map(str, drop_repeats(df).collect())) == sorted(map(str, df.distinct().collect()))
    assert {r.k for r in drop_repeats(df, ["k"]).collect()} == {1, 2} and drop_repeats(df, ["k"]).count() == 2
    for found in (drop_repeats(df), drop_repeats(df, ["k"])):
        plan = found._jdf.queryExecution().sparkPlan().toString() + found._jdf.queryExecution().executedPlan().toString()
        below = plan[plan.rindex("Exchange"):]
        assert not re.search("Aggregate", below) and plan.count("Exchange hashpartitioning") <= 2
