"""Reference SQL of the consent reports, for DuckDB over the landing tables."""

from consentlake.plans.zones_sql import over_zones

CONSENT_HISTORY_SQL = """
WITH dates AS (
    SELECT email, lastUpdateDate AS d, bool_or(shareWithResearchAsOfDate IS NOT NULL) AS consenting, count(*) AS n
    FROM customer_landing WHERE email IS NOT NULL AND lastUpdateDate IS NOT NULL GROUP BY 1, 2),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY email ORDER BY d)
              - row_number() OVER (PARTITION BY email, consenting ORDER BY d) AS island FROM dates),
periods AS (
    SELECT email, min(d) AS valid_from, consenting, sum(n) AS records FROM numbered GROUP BY email, consenting, island)
SELECT email, valid_from, lead(valid_from) OVER (PARTITION BY email ORDER BY valid_from) AS valid_to, consenting,
       CAST(records AS BIGINT) AS records
FROM periods
"""

CONSENT_AGE_AT_READING_SQL = over_zones("""
, dated AS (
    SELECT a."user", epoch_ms(a."timestamp")::DATE AS day, a."timestamp" AS t, c.shareWithResearchAsOfDate AS consent_date
    FROM (SELECT * FROM accelerometer_trusted WHERE "timestamp" BETWEEN -62135596800000 AND 253402300799999) a
    JOIN customer_trusted c ON c.email = a."user")
SELECT "user", day, consent_date,
       CASE WHEN consent_date BETWEEN -62135596800000 AND 253402300799999
            THEN date_diff('day', epoch_ms(consent_date)::DATE, day) END AS age_days,
       count(*) AS readings, count(*) FILTER (WHERE t < consent_date) AS readings_before
FROM dated GROUP BY 1, 2, 3
""")

PURGE_REVOKED_CONSENT_SQL = over_zones("""
, latest AS (
    SELECT email FROM customer_landing c WHERE lastUpdateDate =
        (SELECT max(lastUpdateDate) FROM customer_landing m WHERE m.email = c.email)
    GROUP BY email HAVING count(shareWithResearchAsOfDate) = 0),
kept AS (SELECT * FROM customers_curated WHERE email NOT IN (SELECT email FROM latest)),
owners AS (SELECT serialNumber, count(*) AS k FROM kept GROUP BY serialNumber),
counts AS (
    SELECT 'customer_trusted' AS table_name, (SELECT count(*) FROM customer_trusted) AS rows_before,
           (SELECT count(*) FROM customer_trusted WHERE email IS NULL OR email NOT IN (SELECT email FROM latest)) AS rows_after
    UNION ALL SELECT 'accelerometer_trusted', (SELECT count(*) FROM accelerometer_trusted),
           (SELECT count(*) FROM accelerometer_trusted WHERE "user" NOT IN (SELECT email FROM latest))
    UNION ALL SELECT 'customers_curated', (SELECT count(*) FROM customers_curated), (SELECT count(*) FROM kept)
    UNION ALL SELECT 'step_trainer_trusted', (SELECT count(*) FROM step_trainer_trusted),
           (SELECT count(*) FROM step_trainer_landing s JOIN kept k ON s.serialNumber = k.serialNumber)
    UNION ALL SELECT 'machine_learning_curated', (SELECT count(*) FROM machine_learning_curated),
           (SELECT CAST(coalesce(sum(o.k), 0) AS BIGINT) FROM machine_learning_curated_once m
            JOIN owners o ON o.serialNumber = m.step_trainer_serialNumber
            WHERE m.accelerometer_user NOT IN (SELECT email FROM latest)))
SELECT table_name, rows_before, rows_after, rows_before - rows_after AS rows_removed FROM counts
""")

TRAINING_ROWS_UNDER_CONSENT_SQL = over_zones(f"""
, history AS ({CONSENT_HISTORY_SQL})
SELECT m.* FROM machine_learning_curated_once m WHERE EXISTS (
    SELECT 1 FROM history h WHERE h.email = m.accelerometer_user AND h.consenting
    AND h.valid_from <= m.sensorReadingTime AND (h.valid_to IS NULL OR h.valid_to > m.sensorReadingTime))
""")
