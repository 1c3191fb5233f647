"""Reference SQL of the device reports, for DuckDB over the landing tables."""

from consentlake.plans.zones_sql import over_zones

ATTRIBUTE_SHARED_DEVICE_SESSIONS_SQL = over_zones("""
, pairs AS (SELECT DISTINCT serialNumber, email FROM customer_landing WHERE email IS NOT NULL AND serialNumber IS NOT NULL),
shared AS (SELECT serialNumber FROM pairs GROUP BY 1 HAVING count(*) > 1),
steps AS (SELECT serialNumber, sensorReadingTime AS t FROM step_trainer_landing
          WHERE sensorReadingTime IS NOT NULL AND serialNumber IN (SELECT serialNumber FROM shared)),
marked AS (SELECT *, t - lag(t) OVER (PARTITION BY serialNumber ORDER BY t) > 30000 AS pause FROM steps),
numbered AS (SELECT *, count(*) FILTER (WHERE pause) OVER (PARTITION BY serialNumber ORDER BY t) AS s FROM marked),
found AS (SELECT serialNumber, s, min(t) AS a, max(t) AS b, count(*) AS n FROM numbered GROUP BY 1, 2),
matches AS (
    SELECT n.serialNumber, n.s, p.email, count(DISTINCT n.t) AS times FROM numbered n
    JOIN pairs p ON p.serialNumber = n.serialNumber
    JOIN accelerometer_landing a ON a."user" = p.email AND a."timestamp" = n.t GROUP BY 1, 2, 3),
ranked AS (SELECT *, row_number() OVER (PARTITION BY serialNumber, s ORDER BY times DESC, email) AS r,
                  count(*) OVER (PARTITION BY serialNumber, s) AS people FROM matches)
SELECT f.serialNumber, f.a AS session_start, f.b AS session_end, f.n AS readings, r.email AS owner,
       coalesce(r.times, 0) AS matched_times, coalesce(r.people - 1, 0) AS rivals,
       CASE WHEN r.email IS NOT NULL
            THEN r.email IN (SELECT email FROM customer_trusted WHERE email IS NOT NULL) END AS owner_trusted
FROM found f LEFT JOIN ranked r ON r.serialNumber = f.serialNumber AND r.s = f.s AND r.r = 1
""")
