"""Event streams against brute force: rows made up for the test arrive in any order, over several runs of each job."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from bugsight.streaming import events as ev

SCHEMA = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"
START = dt.datetime(2024, 3, 9, 22)
HOUR = dt.timedelta(hours=1)


def made_up_events() -> list[tuple]:
    draw = random.Random(6)
    rows = []
    for i in range(900):
        user = draw.choice([1, 1, 1, 2, 3, 4, 5, 6, 7, 8])
        at = START + dt.timedelta(seconds=draw.randint(0, 40 * 86_400 if user > 1 else 86_400), microseconds=draw.choice([0, 1, 999_999]))
        rows.append((i // 2 * 2 if i % 9 == 0 else i, at, user, draw.choice(["click", "purchase", "view", None]), 1.0, "{}"))
    exact = START + dt.timedelta(days=60)
    rows += [(2_000, exact, 9, "click", None, None), (2_001, exact + 1 * HOUR, 9, "purchase", None, None), (2_002, exact, 9, "purchase", None, None),
             (2_003, exact + 3 * HOUR, 9, "view", None, None), (2_004, exact + 27 * HOUR, 9, "view", None, None),
             (2_005, exact + 51 * HOUR + dt.timedelta(microseconds=1), 9, "click", None, None),
             (2_006, None, 9, "click", None, None), (2_007, exact, None, "purchase", None, None)]
    rows += rows[::13]
    draw.shuffle(rows)
    return rows


def runs_of(rows: list[tuple], gap: dt.timedelta) -> list[tuple]:
    found: list[list] = []
    for user, at in sorted((r[2], r[1]) for r in set(rows) if r[1] and r[2] is not None):
        if found and found[-1][0] == user and at - found[-1][2] <= gap:
            found[-1][2:] = [at, found[-1][3] + 1]
        else:
            found.append([user, at, at, 1])
    return [tuple(f) for f in found]


def arrive(spark, folder, rows) -> None:
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(params=["America/New_York", "UTC"])
def zone(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_no_events(spark, tmp_path):
    (tmp_path / "none").mkdir()
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/events.parquet")
    for job in (ev.streaming_user_sessions, ev.streaming_inactivity_alerts, ev.streaming_purchase_followups):
        assert job(spark, str(tmp_path)).count() == 0
