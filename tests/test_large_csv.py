"""Large CSV files split over tasks, against the reader that gives each file to one task."""

from __future__ import annotations

import csv
import random

import pytest

from tests.conftest import rows_of
from tripmart.sources.csv import read_csv_text, read_large_csv

HEADER = ["start station id", "name", "postal_code"]


@pytest.fixture
def small_blocks(spark):
    """Files are split every few hundred bytes."""
    settings = {"spark.sql.files.maxPartitionBytes": "300", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def write(path, rows, end="\n"):
    with open(path, "w", newline="", encoding="utf-8") as f:
        csv.writer(f, lineterminator=end).writerows([HEADER, *rows])


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_same_rows_with_line_breaks_in_values(spark, tmp_path, small_blocks, end):
    rng = random.Random(3)
    # Made up for the test: values with line breaks, quotes and commas, and one longer than several blocks.
    pieces = ["a", "\n", '"', ",", " ", "é", "\\N", "\n\n", "NULL"]
    rows = [[i, "".join(rng.choices(pieces, k=rng.randrange(9))), rng.choice(["", " x "])] for i in range(400)]
    rows[200][1] = "long\n" * 300
    rows[201][1] = "one line, " * 200
    write(tmp_path / "a.csv", rows[:300], end)
    write(tmp_path / "b.csv", rows[300:], end)
    write(tmp_path / "empty.csv", [], end)
    got = read_large_csv(spark, str(tmp_path))
    assert got.columns == HEADER and got.rdd.getNumPartitions() > 10
    assert rows_of(got) == rows_of(read_csv_text(spark, str(tmp_path)))
    assert got.select("name").where("`start station id` = '200'").first().name == "long\n" * 300


def test_plain_lines_short_lines_and_an_open_quote(spark, tmp_path, small_blocks):
    path = tmp_path / "plain.csv"
    path.write_text("a,b,c\n" + "\n1,2\n\n" * 100 + '3,"left open,4\n5,6,7', encoding="utf-8")
    assert rows_of(read_large_csv(spark, str(path))) == rows_of(read_csv_text(spark, str(path)))
