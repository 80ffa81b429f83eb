"""Uploaded recording files of several dialects; all files are made up for the test."""

from __future__ import annotations

from tessera.plans.accel import recording_files_ingest
from tessera.sources.recording_files import csv_records
from tessera.sources.text_lines import read_lines

FILES = {
    "comma.csv": (1, ",", "Time,X,Y,Z\n0.00,1,2,3\n0.02,\"1,5\",2,3\n0.04,1e0,-2,.5\r\n"),
    "semicolon.csv": (2, ";", "t;a;b;c;magnitude\n0;1;2;3;3.7\n1;1;2;3;\n2;1;2;3;abc\n\n3;1;2;3;NaN\n4;4;4;4;4"),
    "breaks.csv": (3, ",", 'T,X,Y,Z,note\n0,1,1,1,"two\nlines, ""quoted"""\n1,1,1,1,"a\n\n;b"\n2,2,2,2,x\n'),
    "header.csv": (4, "\t", "time\tx\ty\tz\n"),
    "unknown.csv": (None, ",", "a,b,c,d\n1,1,1,1\n"),
}


def test_files_of_several_dialects(spark, tmp_path):
    folder = tmp_path / "uploads"
    folder.mkdir()
    for name, (_, _, text) in FILES.items():
        (folder / name).write_bytes(text.encode())
    uploads = [(name, number, sep) for name, (number, sep, _) in FILES.items() if number]
    found = recording_files_ingest(
        read_lines(spark, str(folder)),
        spark.createDataFrame(uploads, "file_name string, recording_id long, column_sep string"),
        str(tmp_path / "out"),
    )
    assert sorted(map(tuple, found.collect())) == [
        (1, 1, 0.0, 1.0, 2.0, 3.0),
        (1, 3, 0.04, 1.0, -2.0, 0.5),
        (2, 1, 0.0, 1.0, 2.0, 3.0),
        (2, 3, 2.0, 1.0, 2.0, 3.0),
        (2, 6, 4.0, 4.0, 4.0, 4.0),
        (3, 1, 0.0, 1.0, 1.0, 1.0),
        (3, 2, 1.0, 1.0, 1.0, 1.0),
        (3, 3, 2.0, 2.0, 2.0, 2.0),
    ]
    rejected = spark.read.parquet(str(tmp_path / "out" / "rejected"))
    assert sorted((r.recording_id, r.line_no, r.reason) for r in rejected.collect()) == [
        (1, 2, "acc_x is not a number"),
        (2, 2, "extra is missing"),
        (2, 4, "time_s is not a number"),
        (2, 5, "extra is missing"),
    ]


def test_records_go_on_while_a_quote_is_open(spark):
    lines = ['a,"b', "c", '""', 'd"', "e", '"f"', '"', '"']
    rows = [(name, i, line) for name in ("x", "y") for i, line in enumerate(lines, 1)] + [("z", 1, '"one"'), ("z", 2, "")]
    found = csv_records(spark.createDataFrame(rows, "file_name string, line_no long, line string")).collect()
    whole = ['a,"b\nc\n""\nd"', "e", '"f"', '"\n"']
    expected = [(name, i, r) for name in ("x", "y") for i, r in enumerate(whole, 1)] + [("z", 1, '"one"'), ("z", 2, "")]
    assert sorted(map(tuple, found)) == expected
