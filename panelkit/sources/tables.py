"""Read the raw export tables and other Parquet inputs from a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from panelkit.sources.schemas import (
    ADVANCED_LINE_SCHEMA,
    LEAGUE_LINE_SCHEMA,
    PERGAME_LINE_SCHEMA,
)

_SCHEMAS = {
    "league_players": LEAGUE_LINE_SCHEMA,
    "ref_advanced": ADVANCED_LINE_SCHEMA,
    "ref_pergame": PERGAME_LINE_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; export tables get their declared text schema."""
    reader = spark.read
    schema = _SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def league_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "league_players")


def advanced_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ref_advanced")


def pergame_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ref_pergame")
