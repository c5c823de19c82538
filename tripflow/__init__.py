"""tripflow: station-based trip analytics on Spark.

The package cleans a month of bike-share rides, repairs missing station ids,
flags doubtful rides, derives duration, distance, speed and calendar
features, builds station tables, and answers the rebalancing and rider
questions of an operator as DataFrame jobs.

Layout:

* ``functions``  column expressions (rounding, haversine, calendar, regions)
* ``sources``    readers and writers (Parquet tables, CSV exports, JDBC)
* ``operators``  ``DataFrame -> DataFrame`` building blocks and reports
* ``plans``      end-to-end jobs over a folder of tables
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

from tripflow.schema import CLEAN_COLUMNS, RAW_COLUMNS

__all__ = ["CLEAN_COLUMNS", "RAW_COLUMNS"]
