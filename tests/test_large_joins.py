"""Tables that grow with the data are joined by a shuffle, however small their files are."""

from pyspark.sql import functions as F


def joins(df):
    """The join operators of a plan, with how often each occurs."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {name: plan.count(f"{name} [") for name in ("BroadcastHashJoin", "SortMergeJoin")}


def test_fingerprint_copies_are_not_broadcast(spark):
    from tessera.llm.fingerprints import close_pairs
    classes = spark.range(100).select(F.xxhash64("id").alias("bits"))
    assert joins(close_pairs(classes)) == {"BroadcastHashJoin": 0, "SortMergeJoin": 1}


def test_unknown_customers_are_found_by_a_shuffle(spark, tables):
    from tessera.plans import panel
    assert joins(panel.unknown_score_customers(spark, tables)) == {"BroadcastHashJoin": 0, "SortMergeJoin": 1}


def test_part_tables_meet_by_a_shuffle_and_codes_come_to_the_cells(spark, tables):
    from tessera.plans import measures
    plan = measures.measure_token_join(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [Id#" in plan and "BroadcastHashJoin [Id#" not in plan
    cells = [line for line in plan.splitlines() if "Join [value#" in line]
    assert cells and all("BroadcastHashJoin" in line and "BuildRight" in line for line in cells)


def test_customer_months_shuffle_rows_once_before_grouping(spark, tables):
    from tessera.plans import panel
    plan = panel.customer_product_months(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Aggregate" not in plan[plan.index("Exchange hashpartitioning"):]  # what runs before it
    assert "REPARTITION_BY_NUM" in plan  # not merged into fewer, larger partitions


def test_customer_months_are_dealt_over_more_tasks_as_rows_grow(spark, tables, monkeypatch):
    from tessera.operators import joins as J
    from tessera.plans import panel
    rows = panel.raw_panel(spark, tables).count()
    monkeypatch.setattr(J, "ROWS_PER_TASK", -(-rows // 30))
    assert panel.customer_product_months(spark, tables).rdd.getNumPartitions() == 30


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_string_pivot_gathers_tokens_in_one_list(spark, tables):
    from tessera.plans import tokens
    assert plan_of(tokens.token_string_pivot(spark, tables)).count("partial_collect_list(") == 1


def test_part_rows_are_joined_once(spark, tables):
    from tessera.plans import models
    rows, names = models.part_rows(spark, tables)
    assert "Join" not in plan_of(rows) and len(rows.first().features) == len(names)


def test_latest_attributes_are_sorted_after_dealing_customers(spark, tables):
    from tessera.plans import panel
    plan = plan_of(panel.customer_latest_attributes(spark, tables))
    assert plan.count("REPARTITION_BY_NUM") == plan.count("Exchange hashpartitioning") == 1
    assert "Sort" not in plan[plan.index("Exchange hashpartitioning"):]  # what runs before it


def test_cells_are_classed_by_one_rule(spark, tables):
    from tessera.plans import panel
    assert plan_of(panel.panel_column_types(spark, tables)).count("RLIKE") <= 2


def test_cell_classes(spark):
    from tessera.plans import panel
    cells = {None: 0, "  ": 1, " NA": 2, "7": 3, " 42 ": 3, "-5": 3, "1.5": 4, "-0.25": 4, "-": 5, "1.": 5, "/": 5, ":": 5, "+1": 5,
             "2015-01-28": 5, "x": 5, "\u0663": 5}
    rows = spark.createDataFrame(list(cells.items()), "cell string, expected int")
    assert rows.selectExpr("cell", "expected", panel.cell_class("cell") + " AS found").where("expected <> found").collect() == []


def test_measure_vectors_are_saved(spark, tables):
    from tessera.plans import models
    assert "Exchange" not in plan_of(models.measure_vectors(spark, tables))
