"""Tables partitioned by column values, read back one partition at a time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_partitioned(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Replace the table at ``path`` with ``df``, one folder per value of ``columns``.

    Rows are first clustered by the partition values so each task writes
    few partition folders; adaptive execution splits a large one over tasks."""
    df.hint("rebalance", *columns).write.mode("overwrite").partitionBy(*columns).parquet(path)


def read_month(spark: SparkSession, path: str, schema_ddl: str, values: Mapping[str, str]) -> DataFrame:
    """Read only the partition whose columns equal ``values``.

    The declared schema keeps partition values as text ('07' stays '07'),
    and the equality filters prune the listing to that partition's files.
    """
    df = spark.read.schema(schema_ddl).parquet(path)
    for c, v in values.items():
        df = df.where(F.col(c) == F.lit(v))
    columns = [f.split()[0] for f in schema_ddl.split(", ")]
    return df.select(*columns)
