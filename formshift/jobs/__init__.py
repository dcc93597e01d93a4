"""Ready-made jobs over a folder of Parquet tables.

Each job takes ``(spark, folder)``, reads the tables it needs from
``folder/<table>.parquet`` and returns a DataFrame. Jobs that write (CSV
exports, rule documents, reports, merged stores, stream sinks) write under the
session's shared checkpoint folder and return what they wrote, read back.
"""
