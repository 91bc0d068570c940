"""The refresh jobs write staging and warehouse tables into a relational database as well.

The database is an embedded, in-memory Derby seen only by this process.
"""

from __future__ import annotations

import uuid
from tripmart.plans import refresh

# Derby stores text as CLOB, which it cannot compare in a pushed-down filter.
DERBY = (("driver", "org.apache.derby.jdbc.EmbeddedDriver"), ("pushDownPredicate", "false"))


def multiset(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_database_tables_are_emptied_from_the_facts_up(spark, monkeypatch):
    written = []
    monkeypatch.setattr(refresh, "write_jdbc", lambda df, url, table, *_, mode="overwrite": written.append((table, df.count(), mode)))
    load = refresh.DatabaseTables(spark, "jdbc:none", {}).load()
    load.replace(spark.range(3), "warehouse/dim_bike")
    load.replace(spark.range(5), "warehouse/fact_trip_data", refresh.START_MONTH)
    assert not written and load.read("warehouse/dim_bike").count() == 3
    load.publish()
    assert written == [
        ("fact_trip_data", 0, "overwrite"), ("dim_bike", 0, "overwrite"), ("dim_bike", 3, "append"), ("fact_trip_data", 5, "append")
    ]
    assert load.rows("warehouse/fact_trip_data") == 5
