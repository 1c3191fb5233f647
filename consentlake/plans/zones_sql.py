"""Reference SQL of the zone tables, written for DuckDB over the landing tables.

Each zone is stated the direct way -- a window for the dedup, the
device-to-owner bridge joined to phone readings for the training table -- so
tests can hold the Spark plans, which take other routes, against it.
"""

ZONE_CTES = """
WITH customer_trusted AS (
    SELECT customerName, email, phone, birthDay, serialNumber, registrationDate, lastUpdateDate,
           shareWithResearchAsOfDate, shareWithPublicAsOfDate, shareWithFriendsAsOfDate
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY email
            ORDER BY registrationDate NULLS FIRST, lastUpdateDate NULLS FIRST, customerName NULLS FIRST,
                     email NULLS FIRST, phone NULLS FIRST, birthDay NULLS FIRST, serialNumber NULLS FIRST,
                     shareWithResearchAsOfDate NULLS FIRST, shareWithPublicAsOfDate NULLS FIRST,
                     shareWithFriendsAsOfDate NULLS FIRST) AS rn
        FROM customer_landing
        WHERE shareWithResearchAsOfDate IS NOT NULL
    ) WHERE rn = 1
),
accelerometer_trusted AS (
    SELECT "timestamp", "user", x, y, z
    FROM accelerometer_landing
    WHERE "user" IN (SELECT email FROM customer_trusted)
),
customers_curated AS (
    SELECT serialNumber, shareWithPublicAsOfDate, birthDay, registrationDate, shareWithResearchAsOfDate,
           customerName, email, lastUpdateDate, phone, shareWithFriendsAsOfDate
    FROM customer_trusted
    WHERE email IN (SELECT "user" FROM accelerometer_landing)
),
step_trainer_trusted AS (
    SELECT s.sensorReadingTime, s.serialNumber, s.distanceFromObject
    FROM step_trainer_landing s JOIN customers_curated c ON s.serialNumber = c.serialNumber
),
step_trainer_trusted_once AS (
    SELECT sensorReadingTime, serialNumber, distanceFromObject
    FROM step_trainer_landing
    WHERE serialNumber IN (SELECT serialNumber FROM customers_curated)
),
device_owner_bridge AS (
    SELECT t.sensorReadingTime, t.serialNumber AS step_trainer_serialNumber, t.distanceFromObject,
           c.email AS customer_email
    FROM step_trainer_trusted t JOIN customers_curated c ON t.serialNumber = c.serialNumber
),
machine_learning_curated AS (
    SELECT b.sensorReadingTime, b.step_trainer_serialNumber, b.distanceFromObject,
           a."timestamp" AS accelerometer_timeStamp, a."user" AS accelerometer_user, a.x, a.y, a.z
    FROM device_owner_bridge b
    JOIN accelerometer_trusted a ON b.customer_email = a."user" AND b.sensorReadingTime = a."timestamp"
),
machine_learning_curated_once AS (
    SELECT s.sensorReadingTime, s.serialNumber AS step_trainer_serialNumber, s.distanceFromObject,
           a."timestamp" AS accelerometer_timeStamp, a."user" AS accelerometer_user, a.x, a.y, a.z
    FROM step_trainer_landing s
    JOIN customers_curated c ON s.serialNumber = c.serialNumber
    JOIN accelerometer_trusted a ON a."user" = c.email AND a."timestamp" = s.sensorReadingTime
)
"""


def over_zones(select: str) -> str:
    """A query over the zone tables, with their definitions in front."""
    return ZONE_CTES + select


CUSTOMER_TRUSTED_SQL = over_zones("SELECT * FROM customer_trusted")
ACCELEROMETER_TRUSTED_SQL = over_zones("SELECT * FROM accelerometer_trusted")
CUSTOMERS_CURATED_SQL = over_zones("SELECT * FROM customers_curated")
STEP_TRAINER_TRUSTED_SQL = over_zones("SELECT * FROM step_trainer_trusted")
STEP_TRAINER_TRUSTED_ONCE_SQL = over_zones("SELECT * FROM step_trainer_trusted_once")
DEVICE_OWNER_BRIDGE_SQL = over_zones("SELECT * FROM device_owner_bridge")
MACHINE_LEARNING_CURATED_SQL = over_zones("SELECT * FROM machine_learning_curated")
MACHINE_LEARNING_CURATED_ONCE_SQL = over_zones("SELECT * FROM machine_learning_curated_once")
BUILD_LAKEHOUSE_SQL = over_zones("""
SELECT 'customer_trusted' AS table_name, count(*) AS row_count FROM customer_trusted
UNION ALL SELECT 'accelerometer_trusted', count(*) FROM accelerometer_trusted
UNION ALL SELECT 'customers_curated', count(*) FROM customers_curated
UNION ALL SELECT 'step_trainer_trusted', count(*) FROM step_trainer_trusted
UNION ALL SELECT 'machine_learning_curated', count(*) FROM machine_learning_curated
""")
