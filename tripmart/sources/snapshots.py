"""Parquet tables of one folder that change together, and whose earlier loads stay readable.

A load writes every table that it changes to a new folder, each once. Its last step
appends one row to the log of loads, which names the folders of all tables. Readers follow
the newest row, so they see all changes of a load or none; a load that fails before that row
leaves every table as it was. A table can be kept in parts (months, say), and a load may
replace some of them: the new row then names the old folders of the others.

Loads into one folder run one after the other. Folders of earlier loads are never removed
here; ``unused_folders`` lists those that no recent load refers to.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.operators.schema import timestamp_literal
from tripmart.session import now

LOG_SCHEMA = "load bigint, loaded_at timestamp_ntz, tables string"
_PART = "__tm_part"


class OutdatedLoad(RuntimeError):
    """Another load was published after this one had begun."""


class Tables:
    """The tables under ``root`` as the newest load, or the load of that number, left them.

    What is read stays the same until ``reopen``, whatever is loaded meanwhile.
    """

    def __init__(self, spark: SparkSession, root: str, load: int | None = None):
        self.spark, self.root = spark, root
        self._log = f"{root}/loads"
        # An empty log is written once; after that this does nothing.
        spark.createDataFrame([], LOG_SCHEMA).write.mode("ignore").parquet(self._log)
        self.reopen(load)

    def loads(self) -> DataFrame:
        """The log: number, time and tables (JSON) of every load."""
        return self.spark.read.schema(LOG_SCHEMA).parquet(self._log)

    def reopen(self, load: int | None = None) -> None:
        """Follow the newest load, or the given one."""
        loads = self.loads() if load is None else self.loads().where(F.col("load") == load)
        row = loads.orderBy(F.desc("load")).first()
        if row is None and load is not None:
            raise ValueError(f"there is no load {load} in {self.root}")
        self.number = row.load if row else 0
        self.tables: dict[str, dict] = json.loads(row.tables) if row else {}

    def exists(self, name: str) -> bool:
        return name in self.tables

    def rows(self, name: str) -> int:
        return sum(part["rows"] for part in self.tables[name]["parts"])

    def parts(self, name: str) -> list[int | None]:
        """The parts that hold rows; a table that is not kept in parts has one, None."""
        return [part["part"] for part in self.tables[name]["parts"]]

    def read(self, name: str, parts: Iterable[int] | None = None) -> DataFrame:
        """The table, or only some of its parts: other folders are not even listed."""
        if name not in self.tables:
            raise KeyError(f"{self.root} has no table {name}")
        table = self.tables[name]
        wanted = None if parts is None else set(parts)
        folders = [p["folder"] for p in table["parts"] if wanted is None or p["part"] in wanted]
        schema = StructType.fromJson(table["schema"])
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{folder}" for folder in folders])

    def load(self) -> Load:
        """A change of tables, published when its ``with`` block ends without an error."""
        return Load(self)

    def publish(self, tables: dict[str, dict], at: datetime) -> None:
        newest = self.loads().agg(F.max("load")).first()[0] or 0
        if newest != self.number:
            raise OutdatedLoad(f"load {newest} was published after load {self.number} had been read")
        row = [F.lit(newest + 1).cast("bigint").alias("load"), timestamp_literal(at).alias("loaded_at")]
        entry = self.spark.range(1).select(*row, F.lit(json.dumps(tables)).alias("tables"))
        entry.coalesce(1).write.mode("append").parquet(self._log)
        self.number, self.tables = newest + 1, tables

    def restore(self, load: int, names: Iterable[str]) -> None:
        """Put the named tables back to what they were after ``load``, all at once and without copying rows."""
        earlier = Tables(self.spark, self.root, load).tables
        missing = [name for name in names if name not in earlier]
        if missing:
            raise ValueError(f"load {load} has no {', '.join(missing)}")
        after = {**self.tables, **{name: earlier[name] for name in names}}
        if after != self.tables:
            self.publish(after, now())

    def unused_folders(self, keep_loads: int) -> list[str]:
        """Folders that none of the newest ``keep_loads`` loads refers to, for the owner to remove."""
        rows = self.loads().orderBy(F.desc("load")).collect()
        folders = [{p["folder"] for t in json.loads(r.tables).values() for p in t["parts"]} for r in rows]
        return sorted(set().union(*folders[keep_loads:]) - set().union(*folders[:keep_loads]))


class Load:
    """New contents of some tables, which only this load sees until it is published."""

    def __init__(self, tables: Tables):
        self._tables = tables
        self.changed: dict[str, dict] = {}

    def __enter__(self) -> Load:
        return self

    def __exit__(self, error: type | None, *_: object) -> None:
        if error is None and self.changed:
            self.publish()

    def publish(self) -> None:
        """Let readers see all changes so far."""
        self._tables.publish({**self._tables.tables, **self.changed}, now())
        self.changed = {}

    def _entry(self, name: str) -> dict | None:
        return self.changed.get(name) or self._tables.tables.get(name)

    def replace(self, df: DataFrame, name: str, by: str | None = None) -> int:
        """Write ``df`` as the table's whole content, in parts by the SQL expression ``by`` (a whole number; null: 0) if given; returns its rows."""
        self.changed[name] = {"schema": df.schema.jsonValue(), "parts": self._write(df, name, by)}
        return self.rows(name)

    def replace_parts(self, df: DataFrame, name: str, by: str, parts: Iterable[int]) -> int:
        """Write ``df`` in place of the listed parts, which must hold all its rows; the others keep their files."""
        old, parts = self._entry(name), set(parts)
        new = self._write(df, name, by)
        if not {p["part"] for p in new} <= parts:
            raise ValueError(f"rows of {name} lie outside the parts {sorted(parts)}")
        self.changed[name] = {**old, "parts": [p for p in old["parts"] if p["part"] not in parts] + new}
        return self.rows(name)

    def clear(self, name: str, schema: StructType) -> None:
        """Leave the table without rows."""
        self.changed[name] = {"schema": schema.jsonValue(), "parts": []}

    def rows(self, name: str) -> int:
        return sum(part["rows"] for part in self._entry(name)["parts"])

    def read(self, name: str) -> DataFrame:
        """The table with this load's changes."""
        view = object.__new__(Tables)
        view.spark, view.root, view.tables = self._tables.spark, self._tables.root, {**self._tables.tables, **self.changed}
        return view.read(name)

    def _write(self, df: DataFrame, name: str, by: str | None) -> list[dict]:
        folder = f"tables/{name}/{uuid.uuid4().hex}"
        path = f"{self._tables.root}/{folder}"
        if by is None:
            written = Observation(f"rows written to {name}")
            df.observe(written, F.count(F.lit(1)).alias("rows")).write.parquet(path)
            return [{"part": None, "folder": folder, "rows": int(written.get["rows"])}]
        # Each part is gathered in few files; adaptive execution splits a large one over tasks.
        df.withColumn(_PART, F.expr(f"coalesce(int({by}), 0)")).hint("rebalance", _PART).write.partitionBy(_PART).parquet(path)
        layout = StructType.fromDDL(f"{_PART} int")
        counts = self._tables.spark.read.schema(layout).parquet(path).groupBy(_PART).count().collect()
        return [
            {"part": part, "folder": f"{folder}/{_PART}={part}", "rows": rows}
            for part, rows in sorted(map(tuple, counts))
        ]
