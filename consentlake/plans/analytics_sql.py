"""Reference SQL of the analytics reports, for DuckDB over the landing tables.

The two sketch-based estimates (distinct users per day, distance
percentiles) have no single right answer and are checked against their error
bounds in the tests instead.
"""

from consentlake.plans.zones_sql import over_zones

USER_ACTIVITY_DAILY_SQL = over_zones("""
SELECT "user", CAST(epoch_ms("timestamp") AS DATE) AS day, count(*) AS readings,
       count(DISTINCT "timestamp") AS distinct_times, avg(sqrt(x * x + y * y + z * z)) AS mean_magnitude
FROM accelerometer_trusted WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
""")

DEVICE_DAILY_DISTANCE_STATS_SQL = over_zones("""
SELECT serialNumber, CAST(epoch_ms(sensorReadingTime) AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE distanceFromObject < 0) AS errors,
       count(*) FILTER (WHERE distanceFromObject >= 0) AS valid_readings,
       avg(distanceFromObject) FILTER (WHERE distanceFromObject >= 0) AS avg_distance,
       min(distanceFromObject) FILTER (WHERE distanceFromObject >= 0) AS min_distance,
       max(distanceFromObject) FILTER (WHERE distanceFromObject >= 0) AS max_distance
FROM step_trainer_trusted_once WHERE sensorReadingTime IS NOT NULL GROUP BY 1, 2
""")

USER_MOTION_STATS_SQL = over_zones("""
SELECT "user", count(*) AS readings, avg(x) AS mean_x, avg(y) AS mean_y, avg(z) AS mean_z,
       stddev_samp(x) AS stddev_x, stddev_samp(y) AS stddev_y, stddev_samp(z) AS stddev_z
FROM accelerometer_trusted GROUP BY 1
""")

USER_READING_SPAN_SQL = over_zones("""
SELECT "user", count(*) AS readings, min("timestamp") AS first_reading, max("timestamp") AS last_reading,
       count(DISTINCT CAST(epoch_ms("timestamp") AS DATE)) AS active_days
FROM accelerometer_trusted GROUP BY 1
""")

TRAINING_ROWS_PER_USER_SQL = over_zones("""
SELECT m.accelerometer_user, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM machine_learning_curated d
                              WHERE d.accelerometer_user = m.accelerometer_user)) AS distinct_rows,
       count(DISTINCT step_trainer_serialNumber) AS serials, count(DISTINCT sensorReadingTime) AS aligned_times
FROM machine_learning_curated m GROUP BY 1
""")

TOP_USERS_BY_READINGS_SQL = over_zones("""
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, "user") AS INTEGER) AS rank, "user", count(*) AS readings
    FROM accelerometer_trusted GROUP BY "user"
) WHERE rank <= 10
""")

CONSENT_FLAGS_CUBE_SQL = over_zones("""
SELECT shareWithPublicAsOfDate IS NOT NULL AS has_public, shareWithFriendsAsOfDate IS NOT NULL AS has_friends,
       count(*) AS customers
FROM customer_trusted GROUP BY CUBE (1, 2)
""")

REGISTRATIONS_BY_MONTH_SQL = """
WITH per_email AS (
    SELECT email, min(registrationDate) AS first_registration,
           bool_or(shareWithResearchAsOfDate IS NOT NULL) AS consents
    FROM customer_landing WHERE email IS NOT NULL GROUP BY email
)
SELECT CAST(date_trunc('month', epoch_ms(first_registration)) AS DATE) AS month, count(*) AS new_customers,
       count(*) FILTER (WHERE consents) AS consenting_customers
FROM per_email WHERE first_registration IS NOT NULL GROUP BY 1
"""

READING_SESSIONS_SQL = over_zones("""
, marked AS (
    SELECT "user", "timestamp" AS t,
           CASE WHEN lag("timestamp") OVER w IS NULL OR "timestamp" - lag("timestamp") OVER w > 30000
                THEN 1 ELSE 0 END AS is_start
    FROM accelerometer_trusted WHERE "timestamp" IS NOT NULL
    WINDOW w AS (PARTITION BY "user" ORDER BY "timestamp")
), numbered AS (
    SELECT *, sum(is_start) OVER (PARTITION BY "user" ORDER BY t, is_start DESC ROWS UNBOUNDED PRECEDING) AS sid
    FROM marked
)
SELECT "user", min(t) AS session_start, max(t) AS session_end, count(*) AS readings, max(t) - min(t) AS duration_ms
FROM numbered GROUP BY "user", sid
""")

MOTION_OUTLIERS_SQL = over_zones("""
, r AS (
    SELECT "user", "timestamp", x, y, z, sqrt(x * x + y * y + z * z) AS magnitude
    FROM accelerometer_trusted WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL
), s AS (SELECT "user", avg(magnitude) AS m, stddev_samp(magnitude) AS sd FROM r GROUP BY 1)
SELECT r."user", r."timestamp", r.x, r.y, r.z, r.magnitude, (r.magnitude - s.m) / s.sd AS z_score
FROM r JOIN s ON r."user" = s."user"
WHERE s.sd > 0 AND abs(r.magnitude - s.m) > 4 * s.sd
""")

APPROX_HEAVY_USERS_SQL = """
SELECT "user", count(*) AS est_readings FROM accelerometer_landing WHERE "user" IS NOT NULL GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM accelerometer_landing WHERE "user" IS NOT NULL)
"""

TOLERANT_SENSOR_ALIGNMENT_SQL = over_zones("""
, owned AS (
    SELECT s.sensorReadingTime, s.serialNumber, s.distanceFromObject, c.email AS owner
    FROM step_trainer_trusted_once s JOIN customers_curated c ON s.serialNumber = c.serialNumber
    WHERE s.sensorReadingTime IS NOT NULL
), cand AS (
    SELECT DISTINCT q.owner, q.sensorReadingTime AS t, a."timestamp" AS ts
    FROM (SELECT DISTINCT owner, sensorReadingTime FROM owned) q
    JOIN accelerometer_trusted a ON a."user" = q.owner AND abs(a."timestamp" - q.sensorReadingTime) <= 50
), best AS (
    SELECT owner, t, min(ts) FILTER (WHERE abs(ts - t) = d) AS ts FROM (
        SELECT *, min(abs(ts - t)) OVER (PARTITION BY owner, t) AS d FROM cand) GROUP BY owner, t
)
SELECT o.sensorReadingTime, o.serialNumber AS step_trainer_serialNumber, o.distanceFromObject,
       a."timestamp" AS accelerometer_timeStamp, a."user" AS accelerometer_user, a.x, a.y, a.z,
       a."timestamp" - o.sensorReadingTime AS offset_ms
FROM owned o JOIN best b ON b.owner = o.owner AND b.t = o.sensorReadingTime
JOIN accelerometer_trusted a ON a."user" = o.owner AND a."timestamp" = b.ts
""")

SERIAL_OWNER_COMPONENTS_SQL = """
WITH RECURSIVE edges AS (
    SELECT DISTINCT email, serialNumber FROM customer_landing WHERE email IS NOT NULL AND serialNumber IS NOT NULL
), links AS (
    SELECT DISTINCT a.email AS src, b.email AS dst FROM edges a JOIN edges b ON a.serialNumber = b.serialNumber
), reach(src, dst) AS (
    SELECT src, dst FROM links
    UNION
    SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src
), comp AS (SELECT src AS email, min(dst) AS component FROM reach GROUP BY src)
SELECT c.email, c.component,
       (SELECT count(*) FROM comp d WHERE d.component = c.component) AS component_size,
       (SELECT count(DISTINCT e.serialNumber) FROM edges e JOIN comp d ON d.email = e.email
         WHERE d.component = c.component) AS serials
FROM comp c
"""

DEVICE_SESSIONS_SQL = over_zones("""
, marked AS (
    SELECT serialNumber, sensorReadingTime AS t,
           CASE WHEN lag(sensorReadingTime) OVER w IS NULL OR sensorReadingTime - lag(sensorReadingTime) OVER w > 30000
                THEN 1 ELSE 0 END AS is_start
    FROM step_trainer_trusted_once WHERE sensorReadingTime IS NOT NULL
    WINDOW w AS (PARTITION BY serialNumber ORDER BY sensorReadingTime)
), numbered AS (
    SELECT *, sum(is_start) OVER (PARTITION BY serialNumber ORDER BY t, is_start DESC ROWS UNBOUNDED PRECEDING) AS sid
    FROM marked
)
SELECT serialNumber, min(t) AS session_start, max(t) AS session_end, count(*) AS readings,
       max(t) - min(t) AS duration_ms
FROM numbered GROUP BY serialNumber, sid
""")

DAILY_CONSENT_COVERAGE_SQL = over_zones("""
, landed AS (SELECT CAST(epoch_ms("timestamp") AS DATE) AS day, count(*) AS n FROM accelerometer_landing
             WHERE "timestamp" IS NOT NULL GROUP BY 1),
trusted AS (SELECT CAST(epoch_ms("timestamp") AS DATE) AS day, count(*) AS n FROM accelerometer_trusted
            WHERE "timestamp" IS NOT NULL GROUP BY 1)
SELECT l.day, l.n AS landing_readings, coalesce(t.n, 0) AS trusted_readings,
       coalesce(t.n, 0) / l.n AS trusted_share
FROM landed l LEFT JOIN trusted t ON t.day = l.day
""")
