"""Reading the saved league tables and writing derived ones.

A data folder holds one Parquet dataset per table, ``<root>/<table>.parquet``.
Every read uses the declared schema from :mod:`huddle.schemas`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from huddle.schemas import TABLES


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One saved table of a data folder, read with its declared schema."""
    return spark.read.schema(TABLES[table]).parquet(table_path(root, table))


class LeagueData:
    """Lazy access to the tables of one data folder: ``LeagueData(spark, root).matchups``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, table: str) -> DataFrame:
        if table not in TABLES:
            raise AttributeError(table)
        return read_table(self.spark, self.root, table)


def write_by_season(df: DataFrame, path: str, *more_partitions: str) -> None:
    """Write a table partitioned by season (and more columns), replacing only the partitions written.

    The ``rebalance`` hint has adaptive execution shuffle the rows by the
    partition columns into tasks of a target size, splitting a partition that
    holds a large share of the rows across several tasks. Each folder then
    gets a few files of a reasonable size, instead of one small file from
    every task of the plan.
    """
    (
        df.hint("rebalance", "season", *more_partitions).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("season", *more_partitions)
        .parquet(path)
    )


def read_back(df: DataFrame, path: str) -> DataFrame:
    """The table saved at ``path`` with the columns and types of ``df``; it may hold no rows and so no files."""
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
