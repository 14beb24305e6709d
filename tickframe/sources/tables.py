"""Read the landed and curated tables of a data folder with explicit schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickframe.schema import TABLES


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of ``root`` (``<root>/<name>.parquet``) read with its declared schema."""
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(root, name))
