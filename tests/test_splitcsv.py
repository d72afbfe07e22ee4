"""CSV files cut into records by many tasks, against reading each file from its start."""

import csv
import io

import numpy as np
import pytest
from saleslake.sources.files import write_csv
from saleslake.sources.splitcsv import csv_file_records, open_before, read_large_csv


@pytest.fixture(params=[37, 400, 10_000_000])
def chunk_bytes(spark, request):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {name: spark.conf.get(name) for name in names}
    for name, value in zip(names, (request.param, 0)):
        spark.conf.set(name, value)
    yield request.param
    for name, value in before.items():
        spark.conf.set(name, value)


def _file(draw, rows):
    """Text of a made-up file and its records."""
    values = ["a", "", 'say ""hi""', "two\nlines", "x,y", "\n\n", '""', "tail\r", ",\n,", "é"]
    records = ["category,quantity,unit_price"]
    for _ in range(rows):
        records.append(",".join(f'"{v}"' if draw.random() < 0.8 else "5" for v in draw.choice(values, 3)))
    return "\n".join(records) + "\n", records


def test_records_equal_those_read_from_the_start(spark, tmp_path, chunk_bytes):
    draw = np.random.default_rng(chunk_bytes)
    want = {}
    for i in range(6):
        text, records = _file(draw, 60 * i)
        (tmp_path / f"f{i}.csv").write_bytes(text.encode())
        want |= {(f"f{i}.csv", n): record for n, record in enumerate(records)}
    (tmp_path / "none.csv").write_bytes(b"")
    lines = csv_file_records(spark, str(tmp_path))
    assert chunk_bytes > 1000 or lines.rdd.getNumPartitions() > 10
    assert {(r.src_file.rsplit("/", 1)[1], r.line_no): r.line for r in lines.collect()} == want


def test_stray_quotes_open_nothing(spark, tmp_path, chunk_bytes):
    records = ["a,b", '5" pipe,"x"', '"x"y,"z"', 'w,"two', 'lines"', "end,"]
    (tmp_path / "f.csv").write_text("\n".join(records))
    got = [r.line for r in csv_file_records(spark, str(tmp_path)).orderBy("line_no").collect()]
    assert got == [*records[:3], 'w,"two\nlines"', "end,"]


def test_table_equals_the_one_written(spark, scratch, chunk_bytes):
    rows = [(f"a{i}", None if i % 3 else "", 'x "y"\n, z' * (i % 4), "5") for i in range(90)]
    table = spark.createDataFrame(rows, "`a` string, `b b` string, `c,c` string, d string")
    write_csv(table.repartition(3), f"{scratch}/t")
    back = read_large_csv(spark, f"{scratch}/t")
    assert back.columns == table.columns and sorted(map(repr, back.collect())) == sorted(map(repr, table.collect()))


def test_files_must_share_their_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b\n1,2\n")
    (tmp_path / "b.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="header differs"):
        read_large_csv(spark, str(tmp_path)).collect()


def test_open_quotes_followed_line_by_line():
    draw = np.random.default_rng(2)
    for _ in range(300):
        opens, stays = draw.random((2, draw.integers(0, 9))) < 0.5
        for start in (False, True):
            state, want = start, [start]
            for o, s in zip(opens, stays):
                state = bool(s if state else o)
                want.append(state)
            assert open_before(opens, stays, start).tolist() == want
