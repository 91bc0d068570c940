"""Input profiling: shape, types, NULL share and valid-format share per column.

Each table is profiled in one aggregate (one scan), which yields a single
wide row; that row is turned into one row per column with ``inline``.
Summaries of single files can be stored and merged, so that a growing table
is profiled by reading its new files alone.
Percentages divide before multiplying by 100 and are NULL for an empty table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from tripmart.functions.parsing import is_layout_timestamp, is_valid_date_text

PROFILE_COLUMNS = ("table_name", "column_name", "row_count", "column_count", "data_type", "null_pct", "valid_pct")

Validator = Callable[[Column, object], Column]


def valid_date(c: Column, data_type) -> Column:
    """A date value is valid when present; a text must be exactly yyyy-MM-dd."""
    if isinstance(data_type, DateType):
        return c.isNotNull()
    return is_valid_date_text(c)


def valid_layout_timestamp(c: Column, data_type) -> Column:
    """Text exactly 'yyyy-MM-dd HH:mm:ss.' plus 1-4 digits with a real date and time."""
    if not isinstance(data_type, StringType):
        return c.isNotNull()
    return is_layout_timestamp(c)


# Which columns of the inputs carry a format check.
DEFAULT_VALIDATORS: Mapping[str, Mapping[str, Validator]] = {
    "bike": {"purchase_date": valid_date},
    "trips_2019": {"starttime": valid_layout_timestamp, "stoptime": valid_layout_timestamp},
    "trips_2020": {"starttime": valid_layout_timestamp, "stoptime": valid_layout_timestamp},
}


def _pct(part: Column, whole: Column) -> Column:
    return (F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)).cast("double")


def profile_table(df: DataFrame, table_name: str, validators: Mapping[str, Validator] | None = None) -> DataFrame:
    """One row per column: table_name, column_name, ordinal, row_count,
    column_count, data_type, null_pct, valid_pct (NULL without a check)."""
    validators = validators or {}
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"__n{i}"))
        if f.name in validators:
            aggs.append(F.count_if(validators[f.name](c, f.dataType)).alias(f"__v{i}"))
    wide = df.agg(*aggs)
    rows = F.col("__rows")
    entries = []
    for i, f in enumerate(fields):
        valid = _pct(F.col(f"__v{i}"), rows) if f.name in validators else F.lit(None).cast("double")
        entries.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("ordinal"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                _pct(F.col(f"__n{i}"), rows).alias("null_pct"),
                valid.alias("valid_pct"),
            )
        )
    return wide.select(
        F.lit(table_name).alias("table_name"),
        rows.cast("bigint").alias("row_count"),
        F.lit(len(fields)).alias("column_count"),
        F.inline(F.array(*entries)),
    )


def profile_tables(tables: Mapping[str, DataFrame], validators=DEFAULT_VALIDATORS) -> DataFrame:
    """The profiles of several tables as one frame."""
    parts = [profile_table(df, name, validators.get(name)) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _column_summaries(df: DataFrame, validators: Mapping[str, Validator] | None, precision: int) -> tuple[list[Column], Column]:
    """The aggregates that summarise each column of ``df``, and an array with one entry per column made from them.

    Distinct values are sketched in 2^``precision`` registers, for a standard error of about 1 / sqrt(2^``precision``).
    """
    validators = validators or {}
    aggs, entries, zero = [F.count(F.lit(1)).alias("__rows")], [], F.lit(0).cast("bigint")
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs += [F.count(c).alias(f"__p{i}"), F.hll_sketch_agg(c.cast("string"), precision).alias(f"__d{i}")]
        if f.name in validators:
            aggs.append(F.count_if(validators[f.name](c, f.dataType)).alias(f"__v{i}"))
        valid = F.coalesce(f"__v{i}", zero) if f.name in validators else F.lit(None).cast("bigint")
        entries.append(F.struct(
            F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("ordinal"), F.lit(f.dataType.simpleString()).alias("data_type"),
            F.coalesce(f"__p{i}", zero).alias("present"), valid.alias("valid"), F.col(f"__d{i}").alias("distinct_values"),
        ))
    return aggs, F.array(*entries)


def file_summaries(df: DataFrame, files: DataFrame, validators: Mapping[str, Validator] | None = None) -> DataFrame:
    """Per file and column of ``df``, what ``merged_profile`` needs: counts and a sketch of the distinct values.

    ``files`` (file_path, modified) lists the files of ``df``; those without rows get counts of zero.
    """
    aggs, entries = _column_summaries(df, validators, precision=12)
    wide = df.groupBy(F.col("_metadata.file_path").alias("file_path")).agg(*aggs)
    return files.join(wide, "file_path", "left").select(
        "file_path", "modified", F.coalesce("__rows", F.lit(0)).cast("bigint").alias("row_count"), F.inline(entries)
    )


def delivery_summary(df: DataFrame, validators: Mapping[str, Validator] | None = None) -> DataFrame:
    """Per column of one delivery, counts and a sketch of the distinct values, from one scan."""
    aggs, entries = _column_summaries(df, validators, precision=14)
    return df.agg(*aggs).select(F.col("__rows").alias("row_count"), F.inline(entries))


def compared_deliveries(summaries: Mapping[str, DataFrame]) -> DataFrame:
    """The profile of each delivery and, as scope ``all``, of all together, from their stored summaries.

    A delivery without a column doesn't count for it.
    """
    parts = [df.withColumn("scope", F.explode(F.array(F.lit(name), F.lit("all")))) for name, df in summaries.items()]
    merged = reduce(DataFrame.unionByName, parts).groupBy("scope", "column_name").agg(
        F.sum("row_count").alias("row_count"), F.sum("present").alias("present"), F.sum("valid").alias("valid"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct_values")).alias("distinct_values"),
    )
    rows = F.col("row_count")
    return merged.select(
        "scope", "column_name", "row_count", _pct(rows - F.col("present"), rows).alias("null_pct"),
        _pct(F.col("valid"), rows).alias("valid_pct"), F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
    )


def merged_profile(summaries: DataFrame, table_name: str) -> DataFrame:
    """The profile of a whole table from the summaries of its files, with an estimate of each column's distinct values.

    A column that some files lack counts as NULL there; position and type are those of the newest file that has it.
    """
    rows = summaries.select("file_path", "row_count").distinct().agg(F.sum("row_count")).first()[0] or 0
    total = F.lit(rows).cast("bigint")
    columns = summaries.groupBy("column_name").agg(
        F.max_by(F.struct("ordinal", "data_type"), F.struct("modified", "file_path")).alias("newest"),
        F.sum("present").alias("present"),
        F.sum("valid").alias("valid"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct_values")).alias("distinct_estimate"),
    )
    return columns.select(
        F.lit(table_name).alias("table_name"), "column_name", total.alias("row_count"),
        F.lit(summaries.select("column_name").distinct().count()).alias("column_count"), "newest.data_type",
        _pct(total - F.col("present"), total).alias("null_pct"),
        _pct(F.col("valid"), total).alias("valid_pct"),
        F.coalesce("distinct_estimate", F.lit(0)).cast("bigint").alias("distinct_estimate"),
    )


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows of a table, values untouched.

    Without ``order_by`` which rows come back is open (the cheapest ``n``);
    with it, the ``n`` smallest rows by those columns, the same on every run
    (planned as a per-partition top-n, not a full sort)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
