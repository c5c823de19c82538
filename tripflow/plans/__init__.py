"""End-to-end jobs over a folder of tables.

Every job here takes ``(spark, data_dir, ...)``, reads the tables it needs
from ``data_dir`` and returns a DataFrame; jobs that store results write them
under ``output_dir`` (by default a folder under the session's checkpoint
directory) and return what they stored, read back.
"""
