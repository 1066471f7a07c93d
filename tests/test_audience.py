"""Audience estimates of day ranges against exact counts."""

from __future__ import annotations

import datetime as dt

from compare import duckdb_rows
from encore.operators.audience import audience_of_ranges, store_days
from encore.plans import listening
from encore.plans.reference_sql import SQL_DIR
from encore.session import run_folder

EXACT = """
WITH {play_lines},
heard AS (SELECT CAST(split_part(file_name, '/', 2) AS DATE) AS day, user_id, item_id FROM good_lines WHERE plays > 0),
days AS (SELECT DISTINCT day FROM heard)
SELECT a.day, b.day, count(*), count(DISTINCT user_id), count(DISTINCT item_id)
FROM days a JOIN days b ON a.day <= b.day JOIN heard h ON h.day BETWEEN a.day AND b.day
GROUP BY ALL"""


def test_estimates_are_within_five_percent(spark, medium_dir):
    sql = EXACT.replace("{play_lines}", (SQL_DIR / "_play_lines.sql").read_text().strip())
    exact = {(first, last): counts for first, last, *counts in duckdb_rows(medium_dir, sql)[1]}
    got = {(r.first_day, r.last_day): r for r in listening.audience_by_date_range(spark, medium_dir).collect()}
    assert got.keys() == exact.keys()
    for days, (lines, users, items) in exact.items():
        row = got[days]
        assert row.n_lines == lines
        assert abs(row.approx_users - users) <= 0.05 * users and abs(row.approx_items - items) <= 0.05 * items


def test_storing_a_day_again_replaces_only_that_day(spark):
    def plays(*rows):
        return spark.createDataFrame([(dt.date(2026, 1, day), user, song) for day, user, song in rows],
                                     "day date, user_id string, item_id string")

    path = run_folder(spark, "test-days")
    store_days(plays((1, "a", "x"), (1, "b", "x"), (3, "a", "y")), path)
    store_days(plays((3, "a", "y"), (3, "c", "x"), (3, "c", "x")), path)
    rows = {(r.first_day.day, r.last_day.day): tuple(r)[2:] for r in audience_of_ranges(spark, path).collect()}
    assert rows == {(1, 1): (2, 2, 1), (3, 3): (3, 2, 2), (1, 3): (5, 3, 2)}
    empty = run_folder(spark, "test-days")
    store_days(plays(), empty)
    assert audience_of_ranges(spark, empty).isEmpty()
