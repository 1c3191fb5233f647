"""The training table by month."""

from consentlake import schemas
from consentlake.plans import monthly
from consentlake.workspace import run_folder
from tests.helpers import bag, spark_rows

JANUARY_ENDS = 1_675_209_600_000


def test_parts_hold_all_rows_and_are_read_alone(spark):
    times = [JANUARY_ENDS - 1, JANUARY_ENDS - 1, JANUARY_ENDS, -62_135_596_800_000, 9 * 10**18]
    rows = [(t, "s", None, t, f"u{i}", 1.0, None, 2.0) for i, t in enumerate(times)] * 2
    training = spark.createDataFrame(rows, schemas.MACHINE_LEARNING_CURATED)
    path = run_folder(spark, "test-monthly")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        parts = monthly.publish_months(training, path)
        report = {r.month: tuple(r)[1:] for r in monthly.month_report(parts).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert report == {
        "2023-01": (4, 2, 1, times[0], times[0]), "2023-02": (2, 1, 1, times[2], times[2]),
        "0001-01": (2, 1, 1, times[3], times[3]), None: (2, 1, 1, times[4], times[4])}
    assert bag(spark_rows(parts.drop("month"))) == bag(rows)
    assert bag(spark_rows(spark.table(monthly.TABLE).drop("month"))) == bag(rows)
    january = monthly.read_months(spark, path, ["2023-01"])
    assert bag(spark_rows(january)) == bag(r for r in rows if r[0] == times[0])
    plan = january._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan or "PartitionFilters: [(month" in plan
