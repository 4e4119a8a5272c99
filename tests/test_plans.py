"""Plan checks: relational jobs stay on the JVM and prune the wide scans."""

import pytest

from tessera.operators import profile
from tessera.plans import panel


def test_scan_reads_only_needed_columns(spark, tables):
    plan = panel.snapshot_holdings(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan and "renta" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_patterns_are_counted_before_they_get_names(spark, tables):
    raw = spark.read.parquet(f"{tables}/part_tokens.parquet")
    counts = profile.pattern_counts(raw, "Id", profile.value_columns(raw, ["Id"]))
    plan = counts._jdf.queryExecution().executedPlan().toString()  # the root comes first, the scan last
    assert plan.rindex("filled#") < plan.index("Exchange")
