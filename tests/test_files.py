"""Large files read by many tasks: line numbers, CSV rows and ingest."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tessera.sources.text_lines import read_lines


@pytest.fixture
def small_blocks(spark):
    """Files are cut into blocks of 20 kB, as large ones are into blocks of 128 MB."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    yield spark
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_lines_keep_their_numbers_across_blocks(small_blocks, tmp_path):
    files = {
        "a/long.csv": "h\n" + "\n".join(f"{i},{'x' * (i % 90)}" for i in range(9000)) + "\n",
        "b.csv": "one line without an end",
        "c.csv": "x\r\n\n\ny\rz\x85\n\n",
        "d.csv": "",
        "e.csv": "y" * 70_000 + "\nlast",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    for name, text in files.items():
        lines = text.removesuffix("\n").split("\n") if text else []
        folder = str((tmp_path / name).parent)
        got = read_lines(small_blocks, folder).where(F.col("file_name") == name.split("/")[-1]).orderBy("line_no").collect()
        assert [(r.line_no, r.line) for r in got] == list(enumerate(lines, 1))
