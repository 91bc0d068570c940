"""tripmart: build and check a bike-share trip star schema with Spark.

The package turns raw trip extracts and operator tables into a warehouse of
dimensions and facts, profiles the inputs, checks keys and constraints, and
reports on the result. Every operator is a function from DataFrames to a
DataFrame; only ``sources`` and ``plans`` touch storage.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
