"""Reading and writing named tables: landing tables, zone tables, catalog entries."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from consentlake import schemas


#: Stored rows that one task of an iterative algorithm gets, as it may hold them all in memory.
ROWS_PER_TASK = 1_000_000


def spread(df: DataFrame, least: int = 0) -> DataFrame:
    """Spread rows over all cores, or ``least`` partitions if that is more, when they come in fewer.

    Used before work that costs far more per row than reading it (JSON
    validation, iterative model fits): input stored as a few large files is
    round-robin redistributed first, while input already split into many
    partitions is left as it is.  Meant for rows as they are read: counting
    the partitions of a shuffle would run it.
    """
    if df.isStreaming:
        return df
    parts = max(df.sparkSession.sparkContext.defaultParallelism, least)
    return df.repartition(parts) if df.rdd.getNumPartitions() < parts else df


def stage(df: DataFrame, path: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Write rows to a new folder on shared storage and read them back, cutting the lineage.

    Iterative algorithms read their input many times; reading a stored copy
    avoids recomputing its plan each time and survives lost executors.  The
    number of partitions grows with the rows, so that a task's share does not.
    """
    write_parquet(df, path)
    stored = df.sparkSession.read.parquet(path)
    return spread(stored, -(-stored.count() // rows_per_task))


def table_path(tables_dir: str, name: str) -> str:
    """Location of a Parquet table stored as ``<dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in its order, casting each to the declared type.

    Raises when a declared column is missing, instead of filling it with NULL.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"table lacks declared columns {missing}; has {df.columns}")
    return df.select(
        *[
            (F.col(f"`{f.name}`") if df.schema[f.name].dataType == f.dataType
             else F.col(f"`{f.name}`").cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def read_landing_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A typed landing table (customer_landing, accelerometer_landing, ...)."""
    df = spark.read.parquet(table_path(tables_dir, name))
    if name in schemas.LANDING_TABLES:
        return conform(df, schemas.LANDING_TABLES[name])
    if name == "landing_lines":
        return conform(df, schemas.LANDING_LINES)
    return df


def read_table(spark: SparkSession, table: str, database: str | None = None) -> DataFrame:
    """A table registered in the session catalog, by name."""
    return spark.table(f"`{database}`.`{table}`" if database else f"`{table}`")


def read_with_schema(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet under a declared schema, after checking the files carry exactly it.

    An explicit schema over files that lack a column would silently read NULLs;
    this reader refuses instead, so a later join cannot quietly return nothing.
    """
    found = spark.read.parquet(path).schema
    want = [(f.name, f.dataType) for f in schema.fields]
    have = [(f.name, f.dataType) for f in found.fields]
    if sorted(want, key=lambda t: t[0]) != sorted(have, key=lambda t: t[0]):
        raise ValueError(
            f"{path}: expected columns {[(n, t.simpleString()) for n, t in want]}, "
            f"found {[(n, t.simpleString()) for n, t in have]}"
        )
    return spark.read.schema(schema).parquet(path)


def write_parquet(
    df: DataFrame,
    path: str,
    partition_keys: Iterable[str] = (),
    mode: str = "errorifexists",
) -> None:
    """Write a table as Parquet; by default refuses a path that already holds data."""
    writer = df.write.mode(mode)
    keys = list(partition_keys)
    if keys:
        writer = writer.partitionBy(*keys)
    writer.parquet(path)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(value: str) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def drop_relation(spark: SparkSession, name: str, database: str | None = None) -> None:
    """Remove a catalog name, whether it is a table or a view; files of external tables stay."""
    qualified = f"{_quote(database)}.{_quote(name)}" if database else _quote(name)
    plain = f"{database}.{name}" if database else name
    if not spark.catalog.tableExists(plain):
        return
    kind = (spark.catalog.getTable(plain).tableType or "").upper()
    if kind == "MANAGED":
        # Dropping a managed table deletes its files; that is never this library's call.
        raise ValueError(f"{plain} is a managed table; refusing to replace it")
    if kind == "TEMPORARY":
        spark.catalog.dropTempView(name)
    elif kind == "VIEW":
        spark.sql(f"DROP VIEW IF EXISTS {qualified}")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")


def register_external_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType | None,
    path: str,
    fmt: str = "parquet",
    properties: Mapping[str, str] | None = None,
    comment: str | None = None,
    database: str | None = None,
    options: Mapping[str, str] | None = None,
    partitioned_by: Iterable[str] = (),
) -> str:
    """Name existing files as a catalog table, replacing an earlier registration.

    The table is external: dropping or re-registering it never touches the
    files.  Returns the qualified table name.
    """
    qualified = f"{_quote(database)}.{_quote(name)}" if database else _quote(name)
    drop_relation(spark, name, database)
    cols = ""
    if schema is not None:
        cols = "(" + ", ".join(
            f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields
        ) + ")"
    sql = f"CREATE TABLE {qualified} {cols} USING {fmt}"
    if options:
        sql += " OPTIONS (" + ", ".join(f"{_literal(k)} = {_literal(v)}" for k, v in options.items()) + ")"
    keys = ", ".join(_quote(k) for k in partitioned_by)
    sql += (f" PARTITIONED BY ({keys})" if keys else "") + f" LOCATION {_literal(path)}"
    if comment:
        sql += f" COMMENT {_literal(comment)}"
    if properties:
        sql += " TBLPROPERTIES (" + ", ".join(
            f"{_literal(k)} = {_literal(v)}" for k, v in properties.items()
        ) + ")"
    spark.sql(sql)
    plain = f"{database}.{name}" if database else name
    if any(c.isPartition for c in spark.catalog.listColumns(plain)):
        spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")
    spark.catalog.refreshTable(qualified)
    return qualified


def set_table_properties(
    spark: SparkSession, qualified: str, properties: Mapping[str, str]
) -> None:
    """Attach key-value properties to a registered table."""
    if properties:
        spark.sql(
            f"ALTER TABLE {qualified} SET TBLPROPERTIES ("
            + ", ".join(f"{_literal(k)} = {_literal(v)}" for k, v in properties.items())
            + ")"
        )


def sql_over_views(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Expose frames under the given names and run a SQL query over them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def write_and_register(
    df: DataFrame, spark: SparkSession, name: str, path: str, database: str | None = None
) -> DataFrame:
    """Write a zone table, register it by name and return it read back from storage.

    Reading the written files back cuts the lineage: later jobs start from
    stored Parquet, not from a recomputation of everything before them.
    """
    write_parquet(df, path)
    qualified = register_external_table(spark, name, df.schema, path, "parquet", database=database)
    return spark.table(qualified)
