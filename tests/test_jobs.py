"""Laws the jobs must satisfy where a result is open, approximate or has side effects."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from martforge.jobs import audits, cleaning, reports, warehouse
from martforge.jobs.common import OPERATIONAL_DB, expose_raw, operational_store
from martforge.plans.warehouse import WAREHOUSE_TABLES
from tests.compare import duck


def test_dedupe_reviews_laws(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/shop_reviews.parquet")
    out = cleaning.dedupe_reviews(spark, odd_dir)
    expected = raw.select("review_id").distinct().count()
    assert out.count() == expected
    assert out.exceptAll(raw).count() == 0
    assert out.groupBy("review_id").count().where("count > 1").count() == 0


def test_dedupe_geolocation_laws(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/shop_geolocation.parquet")
    out = cleaning.dedupe_geolocation(spark, odd_dir)
    assert out.count() == raw.select("geolocation_zip_code_prefix").distinct().count()
    assert out.exceptAll(raw).count() == 0


def test_audit_duplicate_rows_splits_the_collapsed_items(spark, odd_dir):
    from martforge.jobs.common import cleaned
    items = cleaned(spark, odd_dir)["items"]
    dups = audits.audit_duplicate_rows(spark, odd_dir)
    groups = items.groupBy("order_id", "product_id").count()
    assert dups.count() == groups.agg(F.sum(F.col("count") - 1)).first()[0]
    assert dups.drop("rn").exceptAll(items).count() == 0
    per_group = dups.groupBy("order_id", "product_id").agg(F.min("rn").alias("lo"), F.max("rn").alias("hi"),
                                                           F.count(F.lit(1)).alias("n"))
    assert per_group.where("lo <> 2 OR hi <> n + 1").count() == 0


def test_repair_city_names_fails_on_two_candidates(spark, sf001):
    with pytest.raises(PySparkException):
        cleaning.repair_city_names(spark, sf001).collect()


def test_delete_first_n_count_law(spark, sf001):
    from martforge.jobs.common import raw
    from martforge.functions.ids import strip_quotes
    from martforge.operators.grouping import dedupe
    n = dedupe(strip_quotes(raw(spark, sf001, "shop_reviews"), ["order_id"]), ["review_id"]).count()
    assert cleaning.delete_first_n(spark, sf001).count() == max(0, n - 1420)


def test_approx_distinct_keys_within_five_percent(spark, sf001):
    out = {(r.table_name, r.column_name): r for r in reports.approx_distinct_keys(spark, sf001).collect()}
    assert len(out) == 13
    for (table, column), r in out.items():
        _, exact = duck(sf001, f"SELECT count(*), count(DISTINCT {column}) FROM {table}")
        assert r.rows == exact[0][0]
        assert abs(r.approx_distinct - exact[0][1]) <= 0.05 * exact[0][1]


def test_approx_distinct_buyers_by_state(spark, sf001):
    _, exact = duck(sf001, "SELECT customer_state, count(*), count(DISTINCT customer_unique_id) "
                           "FROM shop_customers GROUP BY 1")
    est = {r.customer_state: r for r in reports.approx_distinct_buyers_by_state(spark, sf001).collect()}
    assert len(est) == len(exact)
    for state, rows, people in exact:
        assert est[state].customers == rows
        if people < 100:
            assert est[state].approx_buyers == people
        else:
            assert abs(est[state].approx_buyers - people) <= 0.05 * people


def test_approx_heavy_sellers(spark, sf001):
    _, exact = duck(sf001, "SELECT seller_id, count(*) / (SELECT count(*) FROM shop_order_items) "
                           "FROM shop_order_items WHERE seller_id IS NOT NULL GROUP BY 1")
    est = {r.seller_id: r.share_est for r in reports.approx_heavy_sellers(spark, sf001).collect()}
    for seller, share in exact:
        if share >= 0.01:
            assert abs(est[seller] - share) <= 0.1 * share
        if share < 0.009:
            assert seller not in est


def test_validate_raw_schema_reports_missing_and_ignores_extra(spark, sf001, tmp_path):
    out = cleaning.validate_raw_schema(spark, sf001).collect()
    assert len(out) == 52 and all(r.present for r in out)
    assert all(r.null_count <= r.row_count for r in out)
    # a copy of the orders with one column dropped and an extra one added
    d = str(tmp_path)
    for name in ("shop_order_items", "shop_payments", "shop_reviews", "shop_customers", "shop_sellers",
                 "shop_geolocation", "shop_products", "shop_category_translation"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{d}/{name}.parquet")
    (spark.read.parquet(f"{sf001}/shop_orders.parquet").drop("order_approved_at")
     .withColumn("extra", F.lit(1)).write.parquet(f"{d}/shop_orders.parquet"))
    rows = {(r.table_name, r.column_name): r for r in cleaning.validate_raw_schema(spark, d).collect()}
    missing = rows[("shop_orders", "order_approved_at")]
    assert missing.present is False and missing.null_count is None and missing.row_count == 3410
    assert ("shop_orders", "extra") not in rows


def test_cleaning_loss_report_chains_steps(spark, sf001):
    report = reports.cleaning_loss_report(spark, sf001).collect()
    by_table = {}
    for r in report:
        by_table.setdefault(r.table_name, []).append(r)
    for table, steps in by_table.items():
        steps.sort(key=lambda r: r.step_no)
        for a, b in zip(steps, steps[1:]):
            assert a.rows_out == b.rows_in
        for s in steps:
            if not s.step.startswith("backfill"):
                assert s.rows_out <= s.rows_in
    counts = {r.table_name: r.row_count for r in cleaning.clean_all_tables(spark, sf001).collect()}
    for table, steps in by_table.items():
        assert steps[-1].rows_out == counts[table]


def test_empty_warehouse_schema_matches_filled_tables(spark, sf0001):
    out = warehouse.empty_warehouse_schema(spark, sf0001).collect()
    assert all(r.row_count == 0 for r in out)
    for table in WAREHOUSE_TABLES[1:]:
        filled = getattr(warehouse, table)(spark, sf0001)
        listed = sorted((r.position, r.column_name, r.spark_type) for r in out if r.table_name == table)
        assert listed == [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(filled.schema.fields)]


def test_partitioned_fact_prunes_partitions(spark, sf0001):
    parts = warehouse.write_partitioned_fact(spark, sf0001).collect()
    assert sum(r.rows for r in parts) == warehouse.fact_sales(spark, sf0001).count()
    assert all(r.rows > 0 for r in parts)
    from martforge.jobs.common import warehouse_store
    table = warehouse_store(spark).read("fact_sales_by_month")
    month = sorted(r.purchase_month for r in parts if r.purchase_month)[0]
    plan = table.where(F.col("purchase_month") == month)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(purchase_month" in plan


def test_fact_grain_law(spark, sf001):
    for r in warehouse.fact_grain_inflation(spark, sf001).collect():
        assert r.fact_rows == r.order_rows * r.payment_rows * r.item_rows * r.review_rows
    for r in warehouse.fact_dropped_orders(spark, sf001).collect():
        assert not (r.has_payment and r.has_item and r.has_review)


@pytest.mark.parametrize("job", [cleaning.clean_order_items, cleaning.clean_all_tables])
def test_raw_items_are_gone_once_collapsed(spark, sf0001, job):
    raw_items = f"{OPERATIONAL_DB}.shop_order_items"
    spark.range(3).createOrReplaceTempView("shop_order_items")
    expose_raw(operational_store(spark), sf0001, ["shop_order_items"])
    assert spark.table(raw_items).count() > 0
    job(spark, sf0001)
    assert not spark.catalog.tableExists(raw_items)
    assert spark.table("shop_order_items").count() == 3, "a user's own view stays"
    spark.catalog.dropTempView("shop_order_items")


def test_each_audit_runs_at_one_step():
    steps = cleaning.CLEANING_STEPS
    assert sorted(a for _, before, after in steps for a in before + after) == sorted(audits.AUDIT_ORDER)
    assert sorted(t for tables, _, _ in steps for t in tables) == sorted(cleaning.CLEAN_TABLE_ORDER)


def test_review_response_times_rank_error(spark, sf001):
    from martforge.jobs.reference_sql import reference_sql
    head, _, _ = reference_sql("clean_reviews").rpartition("SELECT * FROM reviews_c")
    _, rows = duck(sf001, head + (
        r"""SELECT review_score, datediff('second',
              try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S'),
              try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S')) / 3600.0 AS h
            FROM reviews_c
            WHERE regexp_matches(review_creation_date, '\A\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z')
              AND regexp_matches(review_answer_timestamp, '\A\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z')"""))
    exact = {}
    for score, h in rows:
        if h is not None:
            exact.setdefault(score, []).append(float(h))
    out = {r.review_score: r for r in reports.review_response_times(spark, sf001).collect()}
    assert set(out) == set(exact)
    for score, values in exact.items():
        values.sort()
        n = len(values)
        assert out[score].reviews == n
        for p, got in ((0.5, out[score].median_hours), (0.9, out[score].p90_hours)):
            below = sum(v < got for v in values)
            at_most = sum(v <= got for v in values)
            target = p * n
            assert below - 1 - n / 10000 <= target <= at_most + 1 + n / 10000
