"""The command line writes a report's rows to a new folder."""

from martforge.__main__ import main


def test_report_command_writes_rows(spark, data_dir, tmp_path):
    out = str(tmp_path / "weekday")
    main(["report", "sales.weekday_sales", "--tables", f"{data_dir}/sf0.001", "--out", out])
    rows = spark.read.parquet(out).collect()
    assert 0 < len(rows) <= 7 and {"day_name", "avg_order_value"} <= set(rows[0].asDict())


def test_nightly_command_publishes_every_stage(spark, data_dir, tmp_path):
    from martforge.sources.storage import VersionedTables

    root = str(tmp_path / "retail")
    main(["nightly", "--tables", f"{data_dir}/sf0.001", "--root", root, "--run-id", "n1"])
    assert VersionedTables(spark, f"{root}/catalog").current() == "n1"
    assert VersionedTables(spark, f"{root}/mart").current() == "n1"
    assert VersionedTables(spark, f"{root}/summaries/mv_monthly_sales").current() == "n1"
