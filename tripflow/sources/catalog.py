"""Trip tables kept under a name in the session's catalog.

Each version of a table is written to a folder of its own, and the name is then
pointed at it. A job may therefore read a table and replace it, a failed write
leaves the old version in place, and no earlier files are deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tripflow.session import shared_dir


def store_named_table(df: DataFrame, table: str) -> DataFrame:
    """Make the rows of ``df`` the content of ``table``, and read them by that name.

    An earlier table of that name must have the same columns.
    """
    spark = df.sparkSession
    path = shared_dir(spark, "tables", table, uuid.uuid4().hex)
    df.write.parquet(path)
    if spark.catalog.tableExists(table):
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    else:
        spark.catalog.createTable(table, path=path, source="parquet")
    return spark.table(table)
