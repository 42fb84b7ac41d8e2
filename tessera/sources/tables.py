"""Readers for the workload's landed Parquet tables.

Each table lives in ``<data_dir>/<name>.parquet``. Reads go through the Parquet
source so Catalyst can prune columns and push filters into the scan; the
declared schema is applied by casting, which also lets a table stored with
timezone-less timestamps load as ordinary timestamps.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared column types (only declared columns are kept)."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = TABLES.get(name)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "articles")


def corpus_dirs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_dirs")


def tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tweets")


def relay_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "relay_lines")


def article_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "article_lines")


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "link_edges")


def watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watchlists")


def watch_terms(spark: SparkSession, data_dir: str, list_name: str) -> DataFrame:
    """Terms of one watch list as ``(position, term)``."""
    return watchlists(spark, data_dir).where(F.col("list_name") == list_name).select("position", "term")
