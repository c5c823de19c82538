"""Parquet tables in a data folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RIDES = "rides"
TRIP_STORE = "trip_store"
RIDE_CSV_LINES = "ride_csv_lines"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw monthly trip export."""
    return read_table(spark, data_dir, RIDES)


def read_trip_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored, cleaned trip table."""
    return read_table(spark, data_dir, TRIP_STORE)


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered export files, one row per text line."""
    return read_table(spark, data_dir, RIDE_CSV_LINES)


def read_with_row_identity(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table plus ``_file`` and ``_row``, which identify each row.

    Taken from the file-source metadata, the pair is stable across retries,
    unlike a generated id.
    """
    df = spark.read.parquet(path)
    return df.select(
        "*",
        df["_metadata.file_path"].alias("_file"),
        df["_metadata.row_index"].alias("_row"),
    )
