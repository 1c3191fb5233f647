"""Declared schemas of the landing, zone and raw-line tables.

Column names use the camelCase spelling of the JSON keys; every column is
nullable, and no key is declared unique.
"""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMER_LANDING = T.StructType(
    [
        T.StructField("customerName", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("birthDay", T.StringType()),
        T.StructField("serialNumber", T.StringType()),
        T.StructField("registrationDate", T.LongType()),
        T.StructField("lastUpdateDate", T.LongType()),
        T.StructField("shareWithResearchAsOfDate", T.LongType()),
        T.StructField("shareWithPublicAsOfDate", T.LongType()),
        T.StructField("shareWithFriendsAsOfDate", T.LongType()),
    ]
)

ACCELEROMETER_LANDING = T.StructType(
    [
        T.StructField("user", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
    ]
)

STEP_TRAINER_LANDING = T.StructType(
    [
        T.StructField("sensorReadingTime", T.LongType()),
        T.StructField("serialNumber", T.StringType()),
        T.StructField("distanceFromObject", T.IntegerType()),
    ]
)

# One row per line of a raw landing file.
LANDING_LINES = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# Zone table column orders.
ACCELEROMETER_TRUSTED_COLUMNS = ["timestamp", "user", "x", "y", "z"]
ACCELEROMETER_TRUSTED = T.StructType(
    [ACCELEROMETER_LANDING[c] for c in ACCELEROMETER_TRUSTED_COLUMNS]
)
CUSTOMERS_CURATED_COLUMNS = [
    "serialNumber",
    "shareWithPublicAsOfDate",
    "birthDay",
    "registrationDate",
    "shareWithResearchAsOfDate",
    "customerName",
    "email",
    "lastUpdateDate",
    "phone",
    "shareWithFriendsAsOfDate",
]
STEP_TRAINER_TRUSTED_COLUMNS = ["sensorReadingTime", "serialNumber", "distanceFromObject"]
STEP_TRAINER_SCHEMA = STEP_TRAINER_LANDING
MACHINE_LEARNING_CURATED = T.StructType(
    [
        T.StructField("sensorReadingTime", T.LongType()),
        T.StructField("step_trainer_serialNumber", T.StringType()),
        T.StructField("distanceFromObject", T.IntegerType()),
        T.StructField("accelerometer_timeStamp", T.LongType()),
        T.StructField("accelerometer_user", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
    ]
)
MACHINE_LEARNING_CURATED_COLUMNS = MACHINE_LEARNING_CURATED.fieldNames()

# The landing source name used in raw file listings, and its typed table.
LANDING_SOURCES = {
    "customer": ("customer_landing", CUSTOMER_LANDING),
    "accelerometer": ("accelerometer_landing", ACCELEROMETER_LANDING),
    "step_trainer": ("step_trainer_landing", STEP_TRAINER_LANDING),
}

LANDING_TABLES = {table: schema for table, schema in LANDING_SOURCES.values()}

ZONE_TABLES = [
    "customer_trusted",
    "accelerometer_trusted",
    "customers_curated",
    "step_trainer_trusted",
    "machine_learning_curated",
]
