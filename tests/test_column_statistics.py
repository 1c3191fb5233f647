"""Statistics that add up file by file against plain Python over all rows."""

import pytest
from pyspark.sql import functions as F

from consentlake import schemas
from consentlake.plans import column_statistics as stats
from consentlake.sources import landing_lines as L
from consentlake.sources.tables import read_landing_table
from consentlake.workspace import run_folder
from tests.helpers import data_dir


def assert_matches_rows(report, lines):
    found = {(r.source, r.column_name): r for r in report.collect()}
    assert len(found) == sum(len(schema) for _, schema in schemas.LANDING_SOURCES.values())
    for source, (_, schema) in schemas.LANDING_SOURCES.items():
        rows = L.parse_json_lines(lines, source).collect()
        for field in schema:
            r = found[source, field.name]
            values = [row[field.name] for row in rows if row[field.name] is not None]
            assert (r.records, r.nulls) == (len(rows), len(rows) - len(values))
            distinct = len(set(values))
            assert abs(r.distinct_values - distinct) <= max(2, 0.05 * distinct)
            if not values or isinstance(values[0], str):
                assert r.smallest is r.largest is r.median is None
                continue
            assert (r.smallest, r.largest) == (float(min(values)), float(max(values)))
            assert sum(v <= r.median for v in values) >= 0.49 * len(values)
            assert sum(v >= r.median for v in values) >= 0.49 * len(values)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_statistics_grow_by_new_files_only(spark, sf):
    lines = read_landing_table(spark, data_dir(sf), "landing_lines")
    path = f"{run_folder(spark, 'test-column-statistics', sf)}/summaries"
    early = lines.where(F.crc32("file_name") % 2 == 0)
    assert_matches_rows(stats.column_statistics(stats.add_files(early, path)), early)
    whole = stats.add_files(lines, path)
    assert_matches_rows(stats.column_statistics(whole), lines)
    again = stats.add_files(lines, path)
    assert again.count() == whole.count() == again.select("source", "file_name", "column_name").distinct().count()


def test_no_files(spark):
    lines = spark.createDataFrame([], schemas.LANDING_LINES)
    report = stats.column_statistics(stats.add_files(lines, f"{run_folder(spark, 'test-no-files')}/summaries")).collect()
    assert report and all(tuple(r)[2:] == (0, 0, None, None, 0, None) for r in report)
