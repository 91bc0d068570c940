"""Table specs: load stamps, column defaults and conversion to declared types."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class SchemaViolation(ValueError):
    """A frame does not fit the table it is meant for."""


def timestamp_literal(ts: datetime) -> Column:
    """A zone-free timestamp literal, independent of the session time zone."""
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def stamp_ingest_time(df: DataFrame, ts: datetime, column: str = "created_at") -> DataFrame:
    """Add ``column`` holding the one load time ``ts`` on every row."""
    return df.withColumn(column, timestamp_literal(ts))


@dataclass(frozen=True)
class ColumnSpec:
    """One declared column: name, Spark SQL type, optional length limit and default.

    ``default`` is ``"load_time"``, ``"uuid"`` or None.
    """

    name: str
    data_type: str
    max_length: int | None = None
    default: str | None = None


def apply_column_defaults(df: DataFrame, spec: Sequence[ColumnSpec], load_time: datetime) -> DataFrame:
    """Fill columns the frame omits with their defaults; order columns as the spec.

    A supplied column is kept as it is, NULLs included. An omitted column
    without a default becomes NULL.
    """
    present = set(df.columns)
    cols = []
    for c in spec:
        if c.name in present:
            cols.append(F.col(c.name))
        elif c.default == "load_time":
            cols.append(timestamp_literal(load_time).alias(c.name))
        elif c.default == "uuid":
            cols.append(F.expr("uuid()").alias(c.name))
        else:
            cols.append(F.lit(None).cast(c.data_type).alias(c.name))
    return df.select(*cols)


def conform_schema(df: DataFrame, spec: Sequence[ColumnSpec]) -> DataFrame:
    """Convert ``df`` to the spec's types by column name, or raise.

    Raises ``SchemaViolation`` if the frame has a column the spec lacks, a
    value does not fit its type (overflow, unreadable text), or a text is
    longer than its limit in characters. Missing columns become NULL. One
    aggregate over the frame checks every rule before anything is returned.
    """
    names = {c.name for c in spec}
    unknown = [c for c in df.columns if c not in names]
    if unknown:
        raise SchemaViolation(f"columns not in the target table: {unknown}")
    present = set(df.columns)
    converted = []
    problems = []
    for c in spec:
        if c.name not in present:
            converted.append(F.lit(None).cast(c.data_type).alias(c.name))
            continue
        src = F.col(c.name)
        out = src.try_cast(c.data_type)
        problems.append(F.count_if(src.isNotNull() & out.isNull()).alias(f"{c.name}:does not fit {c.data_type}"))
        if c.max_length is not None:
            problems.append(F.count_if(F.char_length(out) > c.max_length).alias(f"{c.name}:longer than {c.max_length}"))
        converted.append(out.alias(c.name))
    if problems:
        counts = df.agg(*problems).first().asDict()
        bad = {k: v for k, v in counts.items() if v}
        if bad:
            raise SchemaViolation(f"values that do not fit the target table: {bad}")
    return df.select(*converted)
