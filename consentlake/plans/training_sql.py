"""Reference SQL of the training-table reports, for DuckDB over the landing tables."""

from consentlake.plans.zones_sql import over_zones

TRAINING_WINDOWS_SQL = over_zones("""
SELECT accelerometer_user, step_trainer_serialNumber,
       CAST(floor(sensorReadingTime / 5000.0) AS BIGINT) * 5000 AS window_start, count(*) AS samples,
       avg(x) AS mean_x, avg(y) AS mean_y, avg(z) AS mean_z,
       stddev_samp(x) AS stddev_x, stddev_samp(y) AS stddev_y, stddev_samp(z) AS stddev_z,
       avg(sqrt(x * x + y * y + z * z)) AS mean_magnitude,
       avg(distanceFromObject) FILTER (WHERE distanceFromObject >= 0) AS mean_distance,
       min(distanceFromObject) FILTER (WHERE distanceFromObject >= 0) AS min_distance,
       max(distanceFromObject) FILTER (WHERE distanceFromObject >= 0) AS max_distance
FROM (SELECT DISTINCT * FROM machine_learning_curated) GROUP BY 1, 2, 3
""")

TRAINING_LABEL_BALANCE_SQL = over_zones("""
, banded AS (SELECT CASE WHEN distanceFromObject >= 0 THEN distanceFromObject // 50 * 50 END AS band_start, accelerometer_user
             FROM machine_learning_curated)
SELECT band_start, accelerometer_user, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY band_start) AS user_share,
       sum(count(*)) OVER (PARTITION BY band_start) / sum(count(*)) OVER () AS band_share,
       sum(count(*)) OVER (PARTITION BY accelerometer_user) / sum(count(*)) OVER () AS total_user_share
FROM banded GROUP BY band_start, accelerometer_user
""")

UNIFORM_TRAINING_SERIES_SQL = over_zones("""
, points AS (
    SELECT accelerometer_user AS u, step_trainer_serialNumber AS s, sensorReadingTime AS t,
           avg(x) AS x, avg(y) AS y, avg(z) AS z, avg(distanceFromObject) AS d
    FROM (SELECT DISTINCT * FROM machine_learning_curated)
    WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL AND distanceFromObject >= 0 GROUP BY 1, 2, 3),
marked AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY u, s ORDER BY t) <= 2000 THEN 0 ELSE 1 END AS pause FROM points),
numbered AS (SELECT *, sum(pause) OVER (PARTITION BY u, s ORDER BY t) AS n FROM marked),
pairs AS (
    SELECT *, min(t) OVER (PARTITION BY u, s, n) AS series_start, lead(t) OVER w AS nt,
           lead(x) OVER w AS nx, lead(y) OVER w AS ny, lead(z) OVER w AS nz, lead(d) OVER w AS nd
    FROM numbered WINDOW w AS (PARTITION BY u, s, n ORDER BY t)),
grid AS (SELECT *, unnest(generate_series(CAST(ceil(t / 100.0) AS BIGINT) * 100, coalesce(nt - 1, t), 100)) AS g FROM pairs)
SELECT u AS accelerometer_user, s AS step_trainer_serialNumber, series_start, g AS grid_time,
       coalesce(x + (nx - x) * (g - t) / (nt - t), x) AS x, coalesce(y + (ny - y) * (g - t) / (nt - t), y) AS y,
       coalesce(z + (nz - z) * (g - t) / (nt - t), z) AS z, coalesce(d + (nd - d) * (g - t) / (nt - t), d) AS distance
FROM grid
""")
