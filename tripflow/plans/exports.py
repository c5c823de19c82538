"""Delivered export files: parse, quarantine, and load into the clean table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tripflow.plans.monthly import LoadResult, store_clean_trips
from tripflow.schema import RAW_COLUMNS, RAW_SCHEMA
from tripflow.session import shared_dir
from tripflow.sources.csv_lines import parse_export_lines, split_checked
from tripflow.sources.tables import read_csv_lines


@dataclass
class IngestResult:
    """Typed raw trips and quarantined lines, both as stored."""

    rows: DataFrame
    rejects: DataFrame
    rows_path: str
    rejects_path: str


def ingest_lines(lines: DataFrame, output_dir: str) -> IngestResult:
    """Parse export lines, store the typed raw trips and the rejected lines.

    The checked lines (typed fields, plus the text of rejected lines only)
    are persisted for the two writes, so each line is parsed once; a lost
    cached block is rebuilt from the line table.
    """
    spark = lines.sparkSession
    checked = parse_export_lines(lines).checked.persist(StorageLevel.MEMORY_AND_DISK)
    parsed = split_checked(checked, RAW_COLUMNS)
    rows_path = f"{output_dir}/raw_trips"
    rejects_path = f"{output_dir}/quarantine"
    try:
        parsed.rows.write.mode("overwrite").parquet(rows_path)
        parsed.rejects.write.mode("overwrite").parquet(rejects_path)
    finally:
        checked.unpersist()
    stored = spark.read.schema(RAW_SCHEMA).parquet(rows_path).select(*RAW_COLUMNS)
    return IngestResult(stored, spark.read.parquet(rejects_path), rows_path, rejects_path)


def ingest_trip_csv_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Typed raw trips from the delivered export lines; bad lines quarantined."""
    out = output_dir or shared_dir(spark, "ingest_trip_csv_exports")
    return ingest_lines(read_csv_lines(spark, data_dir), out).rows


def load_csv_exports(lines: DataFrame, output_dir: str) -> LoadResult:
    """Export lines all the way to the stored clean table."""
    ingested = ingest_lines(lines, f"{output_dir}/ingest")
    return store_clean_trips(ingested.rows, output_dir)


def clean_csv_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse, validate, clean and enrich the delivered export files."""
    out = output_dir or shared_dir(spark, "clean_csv_exports")
    return load_csv_exports(read_csv_lines(spark, data_dir), out).table
