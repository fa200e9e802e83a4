"""Streaming jobs: a stopped query restarted from its checkpoint ends with each row once."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from martforge.plans.staging import staging_clean_imports, staging_quarantine
from martforge.sources.tables import distinct_sales, read_table
from martforge.streaming import daily_revenue
from martforge.streaming.daily_revenue import daily_store_revenue, late_lines, start_daily_store_revenue
from martforge.streaming.sales_ingest import ingested_sales, start_sales_ingest
from martforge.streaming.staging_triage import start_staging_triage, triaged
from tests.oracle import rows_of_spark


def _land(df, order_col, landing, parts):
    # Test tables are small, so one window over all rows deals them into parts.
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col, "id")))
    for p in range(1, parts + 1):
        yield lambda p=p: ordered.filter(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(
            landing)


def test_sales_ingest_restart_keeps_each_id_once(spark, data_dir, tmp_path):
    sales = read_table(spark, f"{data_dir}/odd", "sales_transactions")
    steps = list(_land(sales, "recorded_at", str(tmp_path / "landing"), 3))
    for i, land in enumerate(steps):
        land()
        start_sales_ingest(spark, str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "ckpt"),
                           max_files_per_trigger=1).awaitTermination()
        if i == 0:
            # Delivering the same file again adds nothing.
            steps[0]()
    got = ingested_sales(spark, str(tmp_path / "table"))
    assert got.count() == got.select("id").distinct().count() == distinct_sales(sales).count()


def test_daily_revenue_counts_late_lines_aside(spark, data_dir, tmp_path):
    sales = read_table(spark, f"{data_dir}/sf0.001", "sales_transactions")
    products = read_table(spark, f"{data_dir}/sf0.001", "products")
    for land in _land(sales, "recorded_at", str(tmp_path / "landing"), 2):
        land()
        start_daily_store_revenue(spark, str(tmp_path / "landing"), products, str(tmp_path / "out"),
                                  str(tmp_path / "ckpt"), lateness_days=30).awaitTermination()
    on_time = daily_store_revenue(spark, str(tmp_path / "out")).agg(F.sum("lines")).first()[0]
    late = late_lines(spark, str(tmp_path / "out")).agg(F.sum("late_lines")).first()[0] or 0
    known = distinct_sales(sales).join(products.filter("store_id is not null").select(
        F.col("id").alias("product_id")), "product_id").count()
    assert on_time + late == known and late > 0


def test_daily_revenue_holds_no_batch_in_memory(spark, data_dir, tmp_path, monkeypatch):
    sales = distinct_sales(read_table(spark, f"{data_dir}/sf0.001", "sales_transactions"))
    lines = sales.withColumn("store_id", F.col("product_id") % 3)

    def refuse(*_):
        raise AssertionError("a batch can be larger than memory")
    monkeypatch.setattr(type(lines), "persist", refuse)
    daily_revenue._batch_writer(str(tmp_path), 30)(lines, 0)
    late = lines.where(daily_revenue.too_late(30)).count()
    assert late_lines(spark, str(tmp_path)).agg(F.sum("late_lines")).first()[0] == late > 0
    totals = daily_store_revenue(spark, str(tmp_path))
    assert totals.agg(F.sum("lines")).first()[0] == lines.count() - late and totals.where("lines = 0").count() == 0


def test_many_products_are_joined_by_sorted_keys(spark, data_dir, tmp_path, monkeypatch):
    sales, products = (read_table(spark, f"{data_dir}/sf0.001", t) for t in ("sales_transactions", "products"))
    sales.write.parquet(str(tmp_path / "landing"))
    found = []
    for most in (200_000, 1):
        monkeypatch.setattr(daily_revenue, "BROADCAST_PRODUCTS", most)
        start_daily_store_revenue(spark, str(tmp_path / "landing"), products, str(tmp_path / f"out{most}"),
                                  str(tmp_path / f"ckpt{most}")).awaitTermination()
        found.append(rows_of_spark(daily_store_revenue(spark, str(tmp_path / f"out{most}"))))
    assert found[0] == found[1] and found[0]


def test_staging_triage_matches_batch_jobs(spark, data_dir, tmp_path):
    staging = read_table(spark, f"{data_dir}/odd", "staging_raw_imports")
    for land in _land(staging, "imported_at", str(tmp_path / "landing"), 2):
        land()
        start_staging_triage(spark, str(tmp_path / "landing"), str(tmp_path / "clean"), str(tmp_path / "quarantine"),
                             str(tmp_path / "ckpt")).awaitTermination()
    got = triaged(spark, str(tmp_path / "clean"), str(tmp_path / "quarantine"))
    pending_ids = staging_clean_imports(staging).select("id")
    assert got.count() == pending_ids.count()
    bad = staging_quarantine(staging).join(pending_ids, "id", "left_semi").select("id", "reason")
    assert rows_of_spark(got.filter("route = 'quarantine'").select("id", "reason")) == rows_of_spark(bad)


def test_batch_sink_keeps_one_attempt_per_batch(spark, tmp_path):
    from martforge.streaming.batch_sink import BatchSink

    sink = BatchSink(spark, str(tmp_path / "sink"), "x bigint")
    assert sink.read().count() == 0
    sink.write(spark.range(3).withColumnRenamed("id", "x"), 0)
    sink.write(spark.range(3).withColumnRenamed("id", "x"), 0)  # the same batch run again
    sink.write(spark.range(10, 12).withColumnRenamed("id", "x"), 1)
    # An attempt whose commit marker never arrived is ignored.
    spark.range(100, 105).withColumnRenamed("id", "x").write.parquet(str(tmp_path / "sink/data/batch=2/attempt=7"))
    assert sorted(r.x for r in sink.read().collect()) == [0, 1, 2, 10, 11]
    assert sorted(r.x for r in sink.compact(str(tmp_path / "compacted")).collect()) == [0, 1, 2, 10, 11]


def test_first_delivery_is_kept_however_late(spark, data_dir, tmp_path):
    sales = read_table(spark, f"{data_dir}/sf0.001", "sales_transactions")
    for land in reversed(list(_land(sales, "recorded_at", str(tmp_path / "landing"), 2))):
        land()
        start_sales_ingest(spark, str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "ckpt"),
                           max_files_per_trigger=1).awaitTermination()
    got = ingested_sales(spark, str(tmp_path / "table"))
    assert got.count() == got.select("id").distinct().count() == distinct_sales(sales).count()
