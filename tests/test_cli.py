"""The command line runs jobs on the paths it is given."""

from saleslake.__main__ import main


def test_report_and_etl(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    assert main(["report", "revenue_by_landing_day", folder, f"{scratch}/report"]) == 0
    assert spark.read.parquet(f"{scratch}/report").count() > 0
    assert main(["etl", f"{folder}/raw_sales.parquet", f"{scratch}/etl", "--format", "parquet",
                 "--quarantine", f"{scratch}/quarantine"]) == 0
    assert spark.read.parquet(f"{scratch}/etl").columns == ["category", "revenue"]
    assert spark.read.parquet(f"{scratch}/quarantine").count() > 0


def test_validate_exit_code(data_dir):
    folder = f"{data_dir}/sf0.001"
    tables = (f"{folder}/raw_sales.parquet", f"{folder}/check_suites.parquet")
    assert main(["validate", *tables, "legacy_unsatisfiable"]) == 1
