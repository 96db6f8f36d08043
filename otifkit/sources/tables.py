"""Typed reads of the input tables.

Each table is read from ``<folder>/<name>.parquet`` with its declared schema,
so column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from otifkit.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(os.path.join(folder, f"{name}.parquet"))


def order_lines_raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_lines_raw")


def inbox_drops(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "inbox_drops")


def correction_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "correction_lines")


def correction_drops(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "correction_drops")


def csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "csv_lines")


def header_aliases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "header_aliases")


def run_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_log")
