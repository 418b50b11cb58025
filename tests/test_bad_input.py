"""Input that has to fail or survive: broken lines, awkward text, clock changes.  All rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from playmart.functions.conform import strict_int
from playmart.functions.timeparts import micros_between, millis_text
from playmart.operators.graph import pagerank
from playmart.plans import jobs, quality, reports
from playmart.session import new_run_dir
from playmart.sources.records import is_json_object, parse_logs, parse_songs

BROKEN = [
    "   ",
    '{"page":"Home"} junk',
    '{"page":"Home"}{"page":"Home"}',
    '{"page":"Home"},{"page":"Home"}',
    '{"page":"Home"}] {"page":"Home"}',
    '{"page":"Home"}} {',
    '[{"page":"Home"}]',
    '{"page":"Ho',
    "7",
    "null",
    '"page"',
]


FILE = "log_data/2018/11/2018-11-01-events-000.json"


def _lines(spark, *lines):
    return spark.createDataFrame([(FILE, k, line) for k, line in enumerate(lines, start=1)], "file_path string, line_no int, line string")


@pytest.mark.parametrize("line", BROKEN)
@pytest.mark.parametrize("parse", [parse_songs, parse_logs])
def test_lines_that_are_not_one_object_fail_the_scan(spark, parse, line):
    with pytest.raises(PySparkException):
        parse(_lines(spark, '{"page":"Home"}', line)).collect()


def test_lines_that_are_not_one_object_are_counted(spark):
    good = ['{"page":"Home"}', ' {"page": "}] {"} ', "{}", ""]
    lines = _lines(spark, *good, *BROKEN)
    assert [r[0] for r in lines.orderBy("line_no").select(is_json_object(F.col("line"))).collect()] == [True] * 3 + [False] * (1 + len(BROKEN))
    for report in (quality.log_quality, quality.catalogue_quality):
        assert {r["check"]: r["value"] for r in report(lines).collect()}["not_json"] == len(BROKEN)


@pytest.mark.parametrize("text", [" 7 ", "7.0", "1e3", "seven", "99999999999", "7\n"])
def test_text_that_is_not_an_int_fails(spark, text):
    with pytest.raises(PySparkException):
        spark.createDataFrame([(text,)], "x string").select(strict_int("x", "x")).collect()


def test_delimited_text_keeps_awkward_values(spark):
    awkward = ["", "a\rb", "\r", "a\nb", "a|b", "'", "''", '"', "\\", "\\'", " x ", None, "#"]
    for first in range(len(awkward)):
        rows = [(k, v) for k, v in enumerate(awkward[first:] + awkward[:first])]
        path = new_run_dir(spark, "test-delimited")
        df = spark.createDataFrame(rows, "id long, value string").coalesce(1)
        jobs.write_delimited(df, path)
        assert sorted(map(tuple, jobs.read_delimited(spark, path, df.schema).collect())) == rows


def test_clock_changes_do_not_shift_times(spark):
    # On this day the clocks of Los Angeles, the time zone of the test session, skip the hour after 2:00.
    rows = spark.createDataFrame([("2018-03-11 02:30:00", "2018-03-11 03:30:00.25")], "a string, b string")
    a, b = (F.col(c).cast("timestamp_ntz") for c in "ab")
    found = rows.select(micros_between(a, b), millis_text(a), millis_text(b), micros_between(a, b + F.expr("INTERVAL 40 DAYS"))).first()
    assert tuple(found) == (3_600_250_000, "2018-03-11 02:30:00.000", "2018-03-11 03:30:00.250", 3_600_250_000 + 40 * 86_400_000_000)


def test_letters_fold_one_by_one(spark):
    row = spark.createDataFrame([("\u00a0İSTANBUL ΣΑΣ ",)], "x string").select(reports._fold("x")).first()
    assert row[0] == "istanbul σασ"


def test_pagerank_that_does_not_converge_fails(spark):
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 3.0)], "src string, dst string, weight double")
    with pytest.raises(RuntimeError):
        pagerank(edges.select(F.col("src").alias("id")), edges, max_iterations=2)
