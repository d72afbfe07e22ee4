"""File sinks round-trip odd values."""

import datetime as dt

from saleslake.sources import files as io

# Made-up values that are hard for CSV: quotes, commas, newlines, white space, Unicode.
ODD = [("a", None), ("b", ""), ("c", " pad "), ("d", 'say "hi"'), ("e", "x,y"), ("f", "l1\nl2"), ("g", "Crème "),
       ("h", "\t"), ("i", '""')]


def test_csv_round_trip(spark, scratch):
    df = spark.createDataFrame(ODD, "k string, v string")
    io.write_csv(df.repartition(3), f"{scratch}/csv")
    back = io.read_csv(spark, f"{scratch}/csv", multiline=True, schema=df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(ODD, key=str)


def test_large_csv_table_is_cut_into_headed_files(spark, scratch):
    df = spark.range(10).selectExpr("string(id) AS k", "concat('a\n', id) AS v").coalesce(1)
    io.write_csv(df, f"{scratch}/csv", file_records=4)
    files = [r.value for r in spark.read.text(f"{scratch}/csv", wholetext=True).collect()]
    assert sorted(f.count('"a\n') for f in files) == [2, 4, 4] and all(f.startswith('"k","v"\n') for f in files)
    assert sorted(io.read_csv(spark, f"{scratch}/csv", multiline=True).collect()) == sorted(df.collect())


def test_csv_quotes_every_field(spark, scratch):
    io.write_csv(spark.createDataFrame([("x", None)], "a string, b string").coalesce(1), f"{scratch}/csv")
    text = "".join(r.value + "\n" for r in spark.read.text(f"{scratch}/csv").collect())
    assert text == '"a","b"\n"x",\n'


def test_empty_csv_table_keeps_its_header(spark, scratch):
    empty = spark.createDataFrame([], "a string, b string")
    io.write_csv(empty, f"{scratch}/csv")
    assert [r.value for r in spark.read.text(f"{scratch}/csv").collect()] == ['"a","b"']
    back = io.read_csv(spark, f"{scratch}/csv", multiline=True)
    assert back.columns == ["a", "b"] and back.count() == 0


def test_csv_keeps_local_times_in_any_session_zone(spark, scratch):
    """02:45 does not exist on that day in New York, yet it is a valid local time."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT TIMESTAMP_NTZ '2026-03-08 02:45:00' AS t UNION ALL SELECT TIMESTAMP_NTZ '2026-03-08 02:45:00.12'")
        io.write_csv(df, f"{scratch}/csv")
        got = sorted(r.t for r in io.read_csv(spark, f"{scratch}/csv").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ["2026-03-08T02:45:00.000000", "2026-03-08T02:45:00.120000"]


def test_json_round_trip_and_missing_state(spark, scratch):
    schema = "seq long, item_id string, completed_at timestamp_ntz"
    df = spark.createDataFrame([(1, "é", dt.datetime(2026, 1, 1, 1, 2, 3, 4)), (2, None, dt.datetime(2026, 1, 2))], schema)
    io.write_json(df, f"{scratch}/state/deep/ledger")
    back = io.read_json_records(spark, f"{scratch}/state/deep/ledger", df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    assert io.read_json_records(spark, f"{scratch}/none", df.schema).count() == 0


def test_corrupt_json_fails(spark, scratch):
    import os
    os.makedirs(f"{scratch}/bad")
    with open(f"{scratch}/bad/part.json", "w") as fh:
        fh.write('{"seq": 1, "item_id": "a"}\n{"seq": 2, "item_id": \n')
    schema = spark.createDataFrame([], "seq long, item_id string").schema
    try:
        io.read_json_records(spark, f"{scratch}/bad", schema).collect()
        raise AssertionError("corrupt state was read")
    except Exception as exc:
        assert "AssertionError" not in type(exc).__name__


def test_parquet_replaces_target(spark, scratch):
    io.write_parquet(spark.range(5), f"{scratch}/p")
    io.write_parquet(spark.range(2), f"{scratch}/p")
    assert spark.read.parquet(f"{scratch}/p").count() == 2


def test_json_array_keeps_order(spark, scratch):
    import os
    os.makedirs(f"{scratch}/arr")
    with open(f"{scratch}/arr/state.json", "w") as fh:
        fh.write('[{"id": "10", "type": "etl"}, {"id": "2", "type": null}, {"id": "1", "type": "api"}]')
    schema = spark.createDataFrame([], "id string, type string").schema
    rows = io.read_json_array(spark, f"{scratch}/arr", schema).collect()
    assert [(r.id, r.seq) for r in rows] == [("10", 1), ("2", 2), ("1", 3)]
    assert io.read_json_array(spark, f"{scratch}/missing", schema).count() == 0
    with open(f"{scratch}/arr/state.json", "w") as fh:
        fh.write('[{"id": "10", "type": "etl"}, {"id": ')
    assert io.read_json_array(spark, f"{scratch}/arr", schema, on_corrupt="skip").count() == 0
