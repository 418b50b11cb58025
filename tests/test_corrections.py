"""Loads that replace tables together, and corrections to loaded tables.  Altered lines are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from playmart.plans import core, corrections, jobs
from playmart.plans.reference_sql import over_star_views
from playmart.schemas import BUSINESS_COLUMNS, STAR_TABLES
from playmart.tables import RawTables
from tests.conftest import as_bag, assert_same_bag, data_dir, duck_over

TABLE_SQL = {
    "songs": core.SONGS_DIMENSION_SQL,
    "artists": core.ARTISTS_DIMENSION_SQL,
    "users": core.USERS_DIMENSION_SQL,
    "time": core.TIME_DIMENSION_SQL,
}


def contents(warehouse):
    return {t: as_bag(warehouse.read(t).collect()) for t in STAR_TABLES}


def assert_same_load(warehouse, folder):
    """The tables are those of a whole load, apart from the ids of the fact."""
    duck = duck_over(folder)
    for table, sql in TABLE_SQL.items():
        assert_same_bag(warehouse.read(table).collect(), duck.execute(over_star_views(sql)).fetchall(), table)
    fact = duck.execute(over_star_views(f"SELECT {', '.join(BUSINESS_COLUMNS)} FROM songplays")).fetchall()
    assert_same_bag(warehouse.read("songplays").select(*BUSINESS_COLUMNS).collect(), fact, "songplays")


@pytest.fixture(scope="module")
def raw(spark):
    return RawTables(spark, data_dir("sf0.001"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_erased_listeners(spark, folder):
    expected = duck_over(folder).execute(jobs.ERASE_LISTENERS_SQL).fetchall()
    assert_same_bag(jobs.erase_listeners(spark, data_dir(folder)).collect(), expected)


def test_erasing_twice_and_broken_lines(spark, raw):
    warehouse = jobs.fresh_warehouse(spark, "test_erase")
    tables = {"loaded_users": raw.loaded_users()}
    with pytest.raises(PySparkException):
        broken = raw.log_lines().withColumn("line", F.when(F.col("line_no") == 3, "{").otherwise(F.col("line")))
        corrections.erase_listeners(spark, broken, tables, [26], warehouse)
    assert not warehouse.exists("loaded_users")
    removed = corrections.erase_listeners(spark, raw.log_lines(), tables, [26], warehouse).collect()
    assert all(r.rows_removed > 0 for r in removed)
    kept = warehouse.read("log_lines")
    assert kept.where("line = ''").count() == raw.log_lines().where("line = ''").count()
    again = corrections.erase_listeners(spark, kept, {"loaded_users": warehouse.read("loaded_users")}, [26], warehouse).collect()
    assert [(r.table_name, r.rows_removed, r.rows_kept) for r in again] == [(r.table_name, 0, r.rows_kept) for r in removed]
