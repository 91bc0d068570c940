"""Tables that change together: failed loads, parts, earlier loads."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tripmart.sources.snapshots import OutdatedLoad, Tables


def values(df):
    return sorted(map(tuple, df.collect()))


def size_of(folder):
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(folder) for f in files)


def test_failed_load_changes_nothing(spark, tmp_path):
    root = str(tmp_path / "store")
    tables = Tables(spark, root)
    assert not tables.exists("a") and tables.number == 0
    with tables.load() as load:
        assert load.replace(spark.range(5).toDF("n"), "a") == 5
        load.replace(spark.range(2).toDF("n"), "b")
    broken = spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("unreadable"))).alias("n"))
    with pytest.raises(Exception, match="unreadable"), tables.load() as load:
        load.replace(spark.range(3).toDF("n"), "a")
        assert load.read("a").count() == 3
        load.replace(broken, "b")
    for view in (tables, Tables(spark, root)):
        assert view.number == 1 and values(view.read("a")) == [(n,) for n in range(5)] and view.read("b").count() == 2


def test_table_is_written_once(spark, tmp_path):
    df = spark.range(300_000).select(F.xxhash64("id").alias("n"))
    df.write.parquet(str(tmp_path / "plain"))
    with Tables(spark, str(tmp_path / "store")).load() as load:
        load.replace(df, "a")
    assert size_of(tmp_path / "store") < 1.05 * size_of(tmp_path / "plain")


def test_only_named_parts_are_rewritten(spark, tmp_path):
    tables = Tables(spark, str(tmp_path / "store"))
    rows = spark.createDataFrame([(1, 202001), (2, 202002), (3, 202102), (4, None)], "id int, day int")
    by = "day div 100"
    with tables.load() as load:
        assert load.replace(rows, "t", by) == 4
    assert sorted(tables.parts("t")) == [0, 2020, 2021] and tables.read("t").schema == rows.schema
    before = {f for f in tables.read("t", [0, 2021]).inputFiles()}
    with tables.load() as load:
        changed = tables.read("t", [2020]).where("id = 2").withColumn("id", F.lit(7))
        assert load.replace_parts(changed, "t", by, [2020, 2019]) == 3
    assert sorted(r.id for r in tables.read("t").collect()) == [3, 4, 7]
    assert before < set(tables.read("t").inputFiles())
    with pytest.raises(ValueError, match="outside"), tables.load() as load:
        load.replace_parts(rows, "t", by, [2020])
    with tables.load() as load:
        load.replace_parts(rows.limit(0), "t", by, [0, 2020, 2021])
    assert tables.read("t").count() == 0 and tables.read("t").columns == ["id", "day"]


def test_restore_and_outdated_loads(spark, tmp_path):
    root = str(tmp_path / "store")
    tables = Tables(spark, root)
    for n in (1, 2):
        with tables.load() as load:
            load.replace(spark.range(n), "a")
            load.replace(spark.range(n), "b")
    first = Tables(spark, root, load=1)
    tables.restore(1, ["a", "b"])
    assert tables.number == 3 and tables.read("a").count() == tables.read("b").count() == 1
    tables.restore(1, ["a", "b"])
    assert tables.number == 3
    with pytest.raises(OutdatedLoad), first.load() as load:
        load.clear("a", first.read("a").schema)
    with pytest.raises(ValueError):
        tables.restore(9, ["a"])
    assert len(tables.unused_folders(keep_loads=1)) == 2 and not tables.unused_folders(keep_loads=3)
    assert Tables(spark, root).read("a").count() == 1
