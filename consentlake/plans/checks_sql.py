"""Reference SQL of the verification reports, for DuckDB over the landing tables."""

from consentlake.plans.zones_sql import over_zones

ZONE_ROW_COUNTS_SQL = over_zones("""
SELECT 'customer_landing' AS table_name, count(*) AS row_count FROM customer_landing
UNION ALL SELECT 'accelerometer_landing', count(*) FROM accelerometer_landing
UNION ALL SELECT 'step_trainer_landing', count(*) FROM step_trainer_landing
UNION ALL SELECT 'customer_trusted', count(*) FROM customer_trusted
UNION ALL SELECT 'accelerometer_trusted', count(*) FROM accelerometer_trusted
UNION ALL SELECT 'customers_curated', count(*) FROM customers_curated
UNION ALL SELECT 'step_trainer_trusted', count(*) FROM step_trainer_trusted
UNION ALL SELECT 'machine_learning_curated', count(*) FROM machine_learning_curated
""")

DUPLICATE_EMAILS_SQL = """
SELECT email, count(*) AS records,
       count(*) FILTER (WHERE shareWithResearchAsOfDate IS NOT NULL) AS consenting_records,
       count(DISTINCT serialNumber) AS serials
FROM customer_landing WHERE email IS NOT NULL
GROUP BY email HAVING count(*) >= 2
"""

SHARED_SERIALS_SQL = over_zones("""
, pairs AS (SELECT DISTINCT serialNumber, email FROM customer_landing
            WHERE serialNumber IS NOT NULL AND email IS NOT NULL),
consenting AS (SELECT DISTINCT email FROM customer_landing WHERE shareWithResearchAsOfDate IS NOT NULL)
SELECT p.serialNumber, count(*) AS owners,
       count(*) FILTER (WHERE p.email IN (SELECT email FROM consenting)) AS consenting_owners,
       (SELECT count(*) FROM customers_curated c WHERE c.serialNumber = p.serialNumber) AS curated_owners,
       (SELECT count(*) FROM step_trainer_landing s WHERE s.serialNumber = p.serialNumber) AS step_readings
FROM pairs p GROUP BY p.serialNumber HAVING count(*) >= 2
""")

JOIN_FANOUT_SQL = over_zones("""
SELECT s.serialNumber, s.n AS step_rows, c.k AS curated_owners, s.n * c.k AS trusted_rows, s.n * c.k * c.k AS bridge_rows
FROM (SELECT serialNumber, count(*) AS n FROM step_trainer_landing GROUP BY serialNumber) s
JOIN (SELECT serialNumber, count(*) AS k FROM customers_curated GROUP BY serialNumber) c
  ON s.serialNumber = c.serialNumber
""")

CONSENT_VIOLATIONS_ACCELEROMETER_SQL = """
SELECT "user", count(*) AS readings FROM accelerometer_landing a
WHERE NOT EXISTS (SELECT 1 FROM customer_landing c
                  WHERE c.email = a."user" AND c.shareWithResearchAsOfDate IS NOT NULL)
GROUP BY "user"
"""

CONSENT_VIOLATIONS_STEP_TRAINER_SQL = over_zones("""
SELECT serialNumber, count(*) AS readings FROM step_trainer_landing s
WHERE NOT EXISTS (SELECT 1 FROM customer_trusted c WHERE c.serialNumber = s.serialNumber)
GROUP BY serialNumber
""")

SERIAL_CONSENT_LEAK_SQL = over_zones("""
SELECT c.serialNumber, c.k AS curated_owners, count(DISTINCT l.email) AS non_consenting_emails,
       (SELECT count(*) FROM step_trainer_trusted t WHERE t.serialNumber = c.serialNumber) AS trusted_readings
FROM (SELECT serialNumber, count(*) AS k FROM customers_curated WHERE serialNumber IS NOT NULL GROUP BY serialNumber) c
JOIN customer_landing l ON l.serialNumber = c.serialNumber
WHERE l.email IS NOT NULL
  AND l.email NOT IN (SELECT email FROM customer_landing WHERE shareWithResearchAsOfDate IS NOT NULL AND email IS NOT NULL)
GROUP BY c.serialNumber, c.k
""")

PRE_CONSENT_READINGS_SQL = over_zones("""
SELECT a."user", c.shareWithResearchAsOfDate AS consent_date, count(*) AS readings_before,
       min(a."timestamp") AS first_reading, max(a."timestamp") AS last_reading
FROM accelerometer_trusted a JOIN customer_trusted c ON a."user" = c.email
WHERE a."timestamp" IS NOT NULL AND a."timestamp" < c.shareWithResearchAsOfDate
GROUP BY a."user", c.shareWithResearchAsOfDate
""")

DEDUP_TIES_SQL = """
WITH consenting AS (SELECT * FROM customer_landing WHERE shareWithResearchAsOfDate IS NOT NULL),
firsts AS (
    SELECT *, min(registrationDate) OVER (PARTITION BY email) AS m,
           count(*) FILTER (WHERE registrationDate IS NULL) OVER (PARTITION BY email) AS nulls
    FROM consenting
),
tied AS (
    SELECT DISTINCT customerName, email, phone, birthDay, serialNumber, registrationDate, lastUpdateDate,
           shareWithResearchAsOfDate, shareWithPublicAsOfDate, shareWithFriendsAsOfDate
    FROM firsts
    WHERE (nulls > 0 AND registrationDate IS NULL) OR (nulls = 0 AND registrationDate = m)
)
SELECT email, any_value(registrationDate) AS registration_date, count(*) AS tied_records
FROM tied GROUP BY email HAVING count(*) >= 2
"""

LOST_SERIALS_SQL = over_zones("""
SELECT l.serialNumber, (SELECT count(*) FROM step_trainer_landing s WHERE s.serialNumber = l.serialNumber) AS step_readings
FROM (SELECT DISTINCT serialNumber FROM customer_landing
      WHERE shareWithResearchAsOfDate IS NOT NULL AND serialNumber IS NOT NULL) l
WHERE l.serialNumber NOT IN (SELECT serialNumber FROM customer_trusted WHERE serialNumber IS NOT NULL)
""")

DUPLICATE_ACCELEROMETER_ROWS_SQL = """
SELECT "timestamp", "user", x, y, z, count(*) AS copies
FROM accelerometer_landing GROUP BY ALL HAVING count(*) >= 2
"""

DUPLICATE_STEP_ROWS_SQL = """
SELECT sensorReadingTime, serialNumber, distanceFromObject, count(*) AS copies
FROM step_trainer_landing GROUP BY ALL HAVING count(*) >= 2
"""

EMAIL_CASE_VARIANTS_SQL = r"""
WITH v AS (
    SELECT email AS v, 1 AS c, 0 AS r FROM customer_landing WHERE email IS NOT NULL
    UNION ALL SELECT "user", 0, 1 FROM accelerometer_landing WHERE "user" IS NOT NULL
)
SELECT lower(regexp_replace(v, '^\s+|\s+$', '', 'g')) AS normalized_email,
       list_sort(list_distinct(list(v))) AS spellings,
       sum(c) AS customer_rows, sum(r) AS reading_rows
FROM v GROUP BY 1 HAVING count(DISTINCT v) >= 2
"""

ORPHAN_ACCELEROMETER_USERS_SQL = """
SELECT "user", count(*) AS readings, min("timestamp") AS first_reading, max("timestamp") AS last_reading
FROM accelerometer_landing
WHERE "user" IS NOT NULL AND "user" NOT IN (SELECT email FROM customer_landing WHERE email IS NOT NULL)
GROUP BY "user"
"""

UNMATCHED_STEP_READINGS_SQL = over_zones("""
, owner_times AS (
    SELECT DISTINCT c.serialNumber, a."timestamp" AS t
    FROM customers_curated c JOIN accelerometer_trusted a ON a."user" = c.email
    WHERE a."timestamp" IS NOT NULL
)
SELECT s.sensorReadingTime, s.serialNumber, s.distanceFromObject,
       (SELECT min(abs(o.t - s.sensorReadingTime)) FROM owner_times o WHERE o.serialNumber = s.serialNumber)
           AS nearest_offset_ms
FROM step_trainer_trusted_once s
WHERE s.sensorReadingTime IS NULL
   OR NOT EXISTS (SELECT 1 FROM owner_times o WHERE o.serialNumber = s.serialNumber AND o.t = s.sensorReadingTime)
""")

CONSENT_REVOCATIONS_SQL = over_zones("""
, latest AS (
    SELECT email, max(lastUpdateDate) AS latest_update FROM customer_landing
    WHERE email IS NOT NULL AND lastUpdateDate IS NOT NULL GROUP BY email
)
SELECT t.email, t.shareWithResearchAsOfDate AS consent_date, l.latest_update,
       (SELECT count(*) FROM accelerometer_trusted a WHERE a."user" = t.email) AS trusted_readings
FROM customer_trusted t JOIN latest l ON l.email = t.email
WHERE NOT EXISTS (SELECT 1 FROM customer_landing c WHERE c.email = t.email
                  AND c.lastUpdateDate = l.latest_update AND c.shareWithResearchAsOfDate IS NOT NULL)
""")

KEY_SKEW_REPORT_SQL = """
WITH counts AS (
    SELECT 'customer_landing' AS table_name, 'email' AS column_name, email AS v, count(*) AS n FROM customer_landing GROUP BY email
    UNION ALL SELECT 'customer_landing', 'serialNumber', serialNumber, count(*) FROM customer_landing GROUP BY serialNumber
    UNION ALL SELECT 'accelerometer_landing', 'user', "user", count(*) FROM accelerometer_landing GROUP BY "user"
    UNION ALL SELECT 'step_trainer_landing', 'serialNumber', serialNumber, count(*) FROM step_trainer_landing GROUP BY serialNumber
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, column_name ORDER BY n DESC, v) AS rk
    FROM counts WHERE v IS NOT NULL
)
SELECT c.table_name, c.column_name, any_value(r.v) AS top_value, any_value(r.n) AS top_rows,
       sum(c.n) AS total_rows, coalesce(sum(c.n) FILTER (WHERE c.v IS NULL), 0) AS null_rows,
       any_value(r.n) / sum(c.n) AS share, count(c.v) AS distinct_values
FROM counts c LEFT JOIN ranked r ON r.table_name = c.table_name AND r.column_name = c.column_name AND r.rk = 1
GROUP BY c.table_name, c.column_name
"""

TRUSTED_INVARIANTS_SQL = over_zones("""
SELECT 'trusted_email_unique' AS rule, count(*) AS violations FROM customer_trusted t
    WHERE (SELECT count(*) FROM customer_trusted u WHERE u.email IS NOT DISTINCT FROM t.email) > 1
UNION ALL SELECT 'trusted_consent', count(*) FROM customer_trusted WHERE shareWithResearchAsOfDate IS NULL
UNION ALL SELECT 'curated_subset', count(*) FROM customers_curated c WHERE NOT EXISTS (
    SELECT 1 FROM customer_trusted t WHERE t.email IS NOT DISTINCT FROM c.email
      AND t.serialNumber IS NOT DISTINCT FROM c.serialNumber AND t.customerName IS NOT DISTINCT FROM c.customerName
      AND t.phone IS NOT DISTINCT FROM c.phone AND t.birthDay IS NOT DISTINCT FROM c.birthDay
      AND t.registrationDate IS NOT DISTINCT FROM c.registrationDate AND t.lastUpdateDate IS NOT DISTINCT FROM c.lastUpdateDate
      AND t.shareWithResearchAsOfDate IS NOT DISTINCT FROM c.shareWithResearchAsOfDate
      AND t.shareWithPublicAsOfDate IS NOT DISTINCT FROM c.shareWithPublicAsOfDate
      AND t.shareWithFriendsAsOfDate IS NOT DISTINCT FROM c.shareWithFriendsAsOfDate)
UNION ALL SELECT 'accelerometer_users_trusted', count(*) FROM accelerometer_trusted a
    WHERE a."user" IS NULL OR a."user" NOT IN (SELECT email FROM customer_trusted WHERE email IS NOT NULL)
UNION ALL SELECT 'step_serials_curated', count(*) FROM step_trainer_trusted s
    WHERE s.serialNumber IS NULL OR s.serialNumber NOT IN (SELECT serialNumber FROM customers_curated WHERE serialNumber IS NOT NULL)
UNION ALL SELECT 'training_users_curated', count(*) FROM machine_learning_curated m
    WHERE m.accelerometer_user IS NULL OR m.accelerometer_user NOT IN (SELECT email FROM customers_curated WHERE email IS NOT NULL)
UNION ALL SELECT 'training_times_equal', count(*) FROM machine_learning_curated
    WHERE sensorReadingTime IS DISTINCT FROM accelerometer_timeStamp
""")

ALIGNMENT_COVERAGE_SQL = over_zones("""
SELECT c.email, c.serialNumber,
       (SELECT count(*) FROM accelerometer_trusted a WHERE a."user" = c.email) AS accelerometer_rows,
       (SELECT count(*) FROM step_trainer_landing s WHERE s.serialNumber = c.serialNumber) AS step_rows,
       (SELECT count(*) FROM machine_learning_curated m WHERE m.accelerometer_user = c.email) AS training_rows,
       (SELECT count(DISTINCT m.accelerometer_timeStamp) FROM machine_learning_curated m
         WHERE m.accelerometer_user = c.email) AS aligned_times
FROM customers_curated c
""")

EMAIL_SERIAL_CHANGES_SQL = over_zones("""
SELECT l.email, list_sort(list_distinct(list(l.serialNumber) FILTER (WHERE l.serialNumber IS NOT NULL))) AS serials,
       count(*) AS records, any_value(t.serialNumber) AS trusted_serial
FROM customer_landing l LEFT JOIN customer_trusted t ON t.email = l.email
WHERE l.email IS NOT NULL
GROUP BY l.email HAVING count(DISTINCT l.serialNumber) >= 2
""")

CONSENT_FUNNEL_SQL = over_zones("""
SELECT 1 AS stage_order, 'landing_emails' AS stage, count(DISTINCT email) AS people FROM customer_landing
UNION ALL SELECT 2, 'consenting_emails', count(DISTINCT email) FROM customer_landing WHERE shareWithResearchAsOfDate IS NOT NULL
UNION ALL SELECT 3, 'trusted_customers', count(*) FROM customer_trusted WHERE email IS NOT NULL
UNION ALL SELECT 4, 'curated_customers', count(*) FROM customers_curated
UNION ALL SELECT 5, 'training_users', count(DISTINCT accelerometer_user) FROM machine_learning_curated
""")


def _profile(table: str, columns: list[tuple[str, bool]]) -> str:
    parts = []
    for col, is_text in columns:
        blanks = (f"count(*) FILTER (WHERE \"{col}\" IS NOT NULL AND regexp_matches(\"{col}\", '^\\s*$'))"
                  if is_text else "NULL::BIGINT")
        parts.append(
            f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS rows, "
            f"count(*) - count(\"{col}\") AS nulls, {blanks} AS blanks, "
            f"count(DISTINCT \"{col}\") AS distinct_values FROM {table}"
        )
    return "\nUNION ALL ".join(parts)


LANDING_NULL_PROFILE_SQL = "\nUNION ALL ".join([
    _profile("customer_landing", [("customerName", True), ("email", True), ("phone", True), ("birthDay", True),
                                  ("serialNumber", True), ("registrationDate", False), ("lastUpdateDate", False),
                                  ("shareWithResearchAsOfDate", False), ("shareWithPublicAsOfDate", False),
                                  ("shareWithFriendsAsOfDate", False)]),
    _profile("accelerometer_landing", [("user", True), ("timestamp", False), ("x", False), ("y", False), ("z", False)]),
    _profile("step_trainer_landing", [("sensorReadingTime", False), ("serialNumber", True), ("distanceFromObject", False)]),
])
