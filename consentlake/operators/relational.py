"""Filters, projections, joins and deduplication used by the zone jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from consentlake.operators.skew import salted_join


def consent_filter(df: DataFrame, column: str = "shareWithResearchAsOfDate") -> DataFrame:
    """Rows whose consent date is set; any value, 0 included, counts as consent."""
    return df.where(F.col(column).isNotNull())


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column equals a literal."""
    return df.where(F.col(column) == F.lit(value))


def add_drop_column(df: DataFrame, name: str, expr: Column | None = None, drop: Sequence[str] = ()) -> DataFrame:
    """Append a computed column and/or remove helper columns."""
    if expr is not None:
        df = df.withColumn(name, expr)
    return df.drop(*drop) if drop else df


def select_fields(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep the named columns, in the given order."""
    return df.select(*[F.col(f"`{n}`") for n in names])


def select_renamed(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Project and rename: ``mapping`` is output name -> input column."""
    return df.select(*[F.col(src).alias(out) for out, src in mapping.items()])


def _ordering(df: DataFrame, order: Sequence[str]) -> list[Column]:
    return [F.col(f"`{c}`").asc_nulls_first() for c in order]


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "row_number") -> DataFrame:
    """Number rows from 1 within each key group, ascending with NULLs first."""
    w = Window.partitionBy(*[F.col(f"`{k}`") for k in keys]).orderBy(*_ordering(df, order))
    return df.withColumn(name, F.row_number().over(w))


def keep_earliest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One whole row per key: the first by ``order`` (ascending, NULLs first).

    When ``order`` lists every column, the survivor is fully determined: rows
    that still tie are identical.  Spark turns the row-number filter into a
    group limit applied before and after the shuffle, so a hot key sends at
    most one row per map task across the network.
    """
    helper = "__rank"
    ranked = number_rows(df, keys, order, helper)
    return ranked.where(F.col(helper) == 1).drop(helper)


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows over the given columns; NULLs compare equal."""
    return (select_fields(df, columns) if columns else df).distinct()


def gate_by_key(
    rows: DataFrame, keys: DataFrame, row_key: str, key_col: str, hot: DataFrame | None = None
) -> DataFrame:
    """Rows whose ``row_key`` equals a ``key_col`` value of ``keys`` exactly, each kept as often as it occurs.

    The key side is reduced to distinct values first (partial aggregation
    before its shuffle), so the result is a semi join whatever the key side's
    multiplicity, and NULL keys match nothing.  Rows of ``hot`` keys are
    gated by broadcast instead of being shuffled.
    """
    allowed = keys.select(F.col(f"`{key_col}`").alias("__key")).where(F.col("__key").isNotNull()).distinct()
    return salted_join(rows, allowed, row_key, "__key", "left_semi", hot)


def gate_by_user(readings: DataFrame, customers: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Accelerometer readings whose user is a customer's email, exactly."""
    return gate_by_key(readings, customers, "user", "email", hot)


def customers_with_readings(customers: DataFrame, readings: DataFrame) -> DataFrame:
    """Customers whose email is the user of at least one reading.

    The readings are cut to their distinct users before the join, so a user
    with a third of all readings costs one row per map task in the shuffle.
    """
    return gate_by_key(customers, readings, "email", "user")


def gate_by_serial(
    readings: DataFrame, customers: DataFrame, how: str = "inner", hot: DataFrame | None = None
) -> DataFrame:
    """Device readings of customers' serials.

    ``how="inner"`` repeats a reading once per customer holding the serial;
    ``how="left_semi"`` keeps each reading once.  The repeat is made after
    joining to one (serial, owner count) row per serial, inside the task that
    holds the reading, so the join side stays unique per key.
    """
    if how == "left_semi":
        return gate_by_key(readings, customers, "serialNumber", "serialNumber", hot)
    if how != "inner":
        raise ValueError("how must be 'inner' or 'left_semi'")
    owners = (
        customers.where(F.col("serialNumber").isNotNull())
        .groupBy(F.col("serialNumber").alias("__serial"))
        .agg(F.count("*").alias("__owners"))
    )
    cols = readings.columns
    joined = salted_join(readings, owners, "serialNumber", "__serial", "inner", hot)
    return joined.select(*cols, F.explode(F.sequence(F.lit(1), F.col("__owners").cast("int"))).alias("__copy")).select(*cols)


def attach_owner(readings: DataFrame, customers: DataFrame) -> DataFrame:
    """Pair each device reading with the email of every customer holding its serial."""
    owners = customers.select(F.col("serialNumber").alias("__serial"), F.col("email").alias("customer_email")).where(
        F.col("__serial").isNotNull()
    )
    joined = readings.join(owners, F.col("serialNumber") == F.col("__serial"), "inner")
    return joined.select(
        "sensorReadingTime",
        F.col("serialNumber").alias("step_trainer_serialNumber"),
        "distanceFromObject",
        "customer_email",
    )


def align_sensors(bridged: DataFrame, accelerometer: DataFrame) -> DataFrame:
    """Join device-to-owner rows to phone readings on equal email and equal time.

    Both keys go into one equi-join, so the shuffle spreads a hot person's
    readings over all partitions by time.
    """
    a = accelerometer.select(
        F.col("user").alias("accelerometer_user"),
        F.col("timestamp").alias("accelerometer_timeStamp"),
        "x", "y", "z",
    )
    joined = bridged.join(
        a,
        (F.col("customer_email") == F.col("accelerometer_user"))
        & (F.col("sensorReadingTime") == F.col("accelerometer_timeStamp")),
        "inner",
    )
    return joined.select(
        "sensorReadingTime", "step_trainer_serialNumber", "distanceFromObject",
        "accelerometer_timeStamp", "accelerometer_user", "x", "y", "z",
    )


def key_counts(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key value (NULL included as a value)."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values found on more than one row, with their counts."""
    return key_counts(df, keys).where(F.col("count") > 1)
