"""Columnar landing tables: one Parquet dataset per raw feed under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.sources.schemas import SCHEMAS

RAW_FEEDS = tuple(SCHEMAS)


def feed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw feed with its declared schema.

    The schema is enforced rather than inferred, so a file whose columns do not
    match fails the read instead of silently producing nulls.
    """
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(feed_path(root, name))


def read_feeds(spark: SparkSession, root: str, names=RAW_FEEDS) -> dict[str, DataFrame]:
    return {name: read_feed(spark, root, name) for name in names}
