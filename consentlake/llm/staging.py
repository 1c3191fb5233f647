"""Tables that an operator writes on its way, on storage that every node sees."""

from __future__ import annotations

from pyspark.sql import DataFrame

from consentlake.workspace import run_folder


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Writes rows to a new folder of the shared checkpoint storage and reads them back.

    This cuts the lineage, survives lost executors, and tells Spark the true
    size of the table, so that it broadcasts it only where it is small.
    """
    path = run_folder(rows.sparkSession, name)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
