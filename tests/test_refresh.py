"""The whole data flow on a few made-up files and requests."""

from saleslake.plans.refresh import refresh

HEADER = "category,quantity,unit_price,product_id"


def _requests(spark):
    return spark.createDataFrame([(1, '{"revenue": 5}'), (2, "{}"), (3, None)], "request_id long, body string")


def _landing(spark, records):
    lines = [("a.csv", i, line) for i, line in enumerate([HEADER, *records])]
    return spark.createDataFrame(lines, "src_file string, line_no long, line string")


def test_every_stage_is_reported(spark, scratch):
    records = [f'"c{i}","2","10.5","P{i}"' for i in range(8)] + ["", '"short"', '"gone","0","1","P"', '"nan","1","NaN","P"', ',"1","2.0","P"']
    report = refresh(spark, _landing(spark, records), _requests(spark), scratch).collect()
    assert [tuple(r) for r in report] == [("etl", 13, 10, True), ("validate", 10, 8, False), ("train", 9, 7, True),
                                          ("score", 3, 1, True), ("chart", 10, 9, True)]
    read = spark.read.parquet
    assert read(f"{scratch}/quarantine").count() == 2 and read(f"{scratch}/validation").count() == 3
    assert read(f"{scratch}/chart").count() == 9 and round(read(f"{scratch}/predictions").filter("request_id = 1").first().prediction, 6) == 5
    assert read(f"{scratch}/run").first().model == "LinearRegression"


def test_clean_files_pass_the_validation(spark, scratch):
    report = refresh(spark, _landing(spark, [f'"c{i}","1","{i}.0",' for i in range(5)]), _requests(spark), scratch).collect()
    assert [tuple(r) for r in report][1] == ("validate", 5, 5, True)
