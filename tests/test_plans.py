"""Physical plans: JVM-side expressions only, pruned day partitions, broadcast dimensions."""

from __future__ import annotations

from turnstile.plans import core, serving


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_has_no_python_and_broadcasts_dimensions(spark, sf001):
    from turnstile.operators.turnover import enrich, ledger_transactions
    from turnstile.plans.warehouse import warehouse

    wh = warehouse(spark, sf001)
    df = enrich(ledger_transactions(wh.decoded_ledger()), wh.dimensions())
    text = plan_text(df)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert text.count("BroadcastHashJoin") == 7


def test_time_range_prunes_day_partitions(spark, sf001):
    df = serving.time_range_totals(spark, sf001)
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(day" in text
    assert "2025-01-01" in text or "20089" in text


def test_serving_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(core.monthly_category_turnover(spark, sf001))
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "item_category_name" in read_schema and "document_no" not in read_schema


def test_dimension_latest_rule_aggregates_partially(spark, sf001):
    from turnstile.operators.dimensions import latest_images
    from turnstile.plans.warehouse import warehouse

    text = plan_text(latest_images(warehouse(spark, sf001).master_topics()))
    assert "partial_max_by" in text


def test_large_dimensions_take_the_shuffle_path_with_the_same_rows(spark, sf001):
    from compare import assert_same_rows
    from turnstile.operators.dimensions import DimensionTables
    from turnstile.operators.turnover import enrich, ledger_transactions
    from turnstile.plans.warehouse import warehouse

    wh = warehouse(spark, sf001)
    dims = wh.dimensions()
    unbounded = DimensionTables(dims.state, dims.sizes, max_rows=0, max_bytes=0)
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = enrich(ledger_transactions(wh.decoded_ledger()), unbounded)
        text = plan_text(df)
        assert "SortMergeJoin" in text
        assert_same_rows(df.collect(), wh.events().collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
