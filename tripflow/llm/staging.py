"""Tables that a job writes between its steps, in the folder all executors share.

Writing a step's result cuts the lineage: a lost executor costs a re-read, not
a re-run, and a result that several later steps use is computed once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.session import shared_dir

# Up to so many ids (8 bytes each), a stored list of them is broadcast.
MAX_BROADCAST_IDS = 2_000_000


def broadcast_ids(ids: DataFrame) -> DataFrame:
    """Mark a stored table of one or two ids a row for broadcast while it is small."""
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


class Staging:
    """A new folder for one run; only tables written through it are removed."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = shared_dir(spark, f"{job}-{uuid.uuid4().hex}")
        self._written: set[str] = set()

    def table(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and read it back."""
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that this run wrote and no longer reads."""
        jvm = self.spark._jvm
        conf = self.spark._jsc.hadoopConfiguration()
        for name in set(names) & self._written:
            path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(conf).delete(path, True)
            self._written.discard(name)
