"""Dense ids, key validation, constraint checks and schema conversion."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tripmart.operators import keys
from tripmart.operators.checks import check_not_null, check_unique
from tripmart.operators.dimensions import KeyViolation, dim_bike
from tripmart.operators.schema import ColumnSpec, SchemaViolation, apply_column_defaults, conform_schema
from tripmart.plans import inputs


@pytest.mark.parametrize("partitions", [1, 3, 11])
@pytest.mark.parametrize("ordered", [False, True])
def test_dense_ids_are_one_to_n(spark, partitions, ordered):
    df = spark.range(0, 5000).select((F.col("id") % 977).alias("k"), F.col("id").alias("v")).repartition(partitions)
    out = keys.with_dense_ids(df, "row_id", order_by=["k", "v"] if ordered else None)
    stats = out.agg(F.count("*"), F.countDistinct("row_id"), F.min("row_id"), F.max("row_id")).first()
    assert tuple(stats) == (5000, 5000, 1, 5000)
    if ordered:
        ranked = out.orderBy("row_id").select("k", "v").collect()
        assert [tuple(r) for r in ranked] == sorted(tuple(r) for r in ranked)


def test_dense_ids_small_path_matches_order(spark):
    df = spark.createDataFrame([(30,), (10,), (20,)], "k int")
    out = keys.with_dense_ids(df, "id", order_by=["k"], rows=3)
    assert [tuple(r) for r in out.orderBy("id").collect()] == [(1, 10), (2, 20), (3, 30)]


def test_surrogate_keys_repeatable(spark):
    src = data_dir("sf0.01")
    a = inputs.surrogate_keys(spark, src)
    b = inputs.surrogate_keys(spark, src)
    cols = [c for c in a.columns]
    assert a.count() == 14733
    assert a.exceptAll(b.select(*cols)).count() == 0
    assert tuple(a.agg(F.min("row_id"), F.max("row_id"), F.countDistinct("row_id")).first()) == (1, 14733, 14733)


@pytest.mark.parametrize("bad_rows", [
    [(None, "x", "m", None)],
    [(7, "x", "m", None), (7, "y", "m", None)],
    [(3_000_000_000, "x", "m", None)],
])
def test_dimension_rejects_bad_natural_keys(spark, bad_rows):
    rows = [(1, "classic", "m", None)] + bad_rows
    df = spark.createDataFrame(rows, "bike_id bigint, type string, model string, purchase_date date")
    with pytest.raises(KeyViolation):
        dim_bike(df, datetime(2024, 1, 1))


def test_checks_find_planted_violations(spark):
    # Made up for the test: a NULL key, a repeated key and a repeated name.
    ut = spark.createDataFrame([(1, "Subscriber"), (1, "Customer"), (None, "Subscriber ")], "user_type_id bigint, user_type_name string")
    nulls = check_not_null({"user_type": (ut, ["user_type_id"])}).collect()
    assert [(r.table_name, r.column_name) for r in nulls] == [("user_type", "user_type_id")]
    assert '"user_type_id":null' in nulls[0].row_text
    dup = {tuple(r) for r in check_unique([("user_type", ut, "user_type_id"), ("user_type", ut, "user_type_name")]).collect()}
    assert dup == {("user_type", "user_type_id", "1", 2)}


def test_conform_schema_rules(spark):
    spec = [ColumnSpec("k", "int"), ColumnSpec("name", "string", max_length=3), ColumnSpec("x", "double")]
    ok = conform_schema(spark.createDataFrame([(5, "abé")], "k bigint, name string"), spec)
    assert [tuple(r) for r in ok.collect()] == [(5, "abé", None)]
    with pytest.raises(SchemaViolation):
        conform_schema(spark.createDataFrame([(5, "a", 1)], "k bigint, name string, extra int"), spec)
    with pytest.raises(SchemaViolation):
        conform_schema(spark.createDataFrame([(3_000_000_000, "a")], "k bigint, name string"), spec)
    with pytest.raises(SchemaViolation):
        conform_schema(spark.createDataFrame([(1, "abcd")], "k bigint, name string"), spec)


def test_column_defaults(spark):
    spec = [ColumnSpec("a", "string"), ColumnSpec("t", "timestamp_ntz", default="load_time"),
            ColumnSpec("u", "string", default="uuid"), ColumnSpec("n", "string", default="uuid")]
    df = spark.createDataFrame([("x", None), ("y", None)], "a string, n string")
    out = apply_column_defaults(df, spec, datetime(2024, 5, 6, 7, 8, 9)).collect()
    assert [r.a for r in out] == ["x", "y"]
    assert {r.t for r in out} == {datetime(2024, 5, 6, 7, 8, 9)}
    assert len({r.u for r in out}) == 2 and all(len(r.u) == 36 for r in out)
    assert all(r.n is None for r in out)
