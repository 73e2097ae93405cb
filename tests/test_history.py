"""Jobs that follow sales, prices and events over time, on small rows made up for the tests."""

import datetime as dt
import random

import pytest
from shelfline.operators.running import total_before
from shelfline.plans import events, facts, incremental
from shelfline.schema import REPORT_KEY
from shelfline.sources.tables import sales
from tests.compare import assert_same_rows

DAY = dt.datetime(2024, 3, 1)
EVENTS = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"


def hours(n, micros=0):
    return DAY + dt.timedelta(hours=n, microseconds=micros)


def test_total_before_in_one_global_order(spark):
    draw = random.Random(3)
    rows = [(i, draw.randint(0, 5)) for i in range(500)]  # many ties
    df = spark.createDataFrame(rows, "id int, value int").repartition(7)
    got = {r.id: r.before for r in total_before(df, [df.value.desc(), df.id], "value", "before").collect()}
    expected, total = {}, 0
    for i, value in sorted(rows, key=lambda r: (-r[1], r[0])):
        expected[i] = total
        total += value
    assert got == expected


def test_a_load_arrives_with_its_first_report(spark):
    rows = [(1, hours(0)), (1, hours(24 * 7)), (2, hours(24 * 7)), (3, None), (3, hours(0))]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = incremental.load_starts(spark.createDataFrame(rows, "load_id long, reported_at timestamp_ntz"), "week", "start")
        assert sorted((r.load_id, r.start.day) for r in found.collect()) == [(1, 26), (1, 26), (2, 4), (3, 26), (3, 26)]
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_changes_rebuild_the_merged_table(spark, odd):
    table = {}
    for r in incremental.sales_change_feed(spark, odd).orderBy("version_month").collect():
        key = tuple(r[k] for k in REPORT_KEY)
        assert (r.change == "insert") == (key not in table)
        assert r.change == "insert" or str(table[key][0]) == str(r.old_sales)
        table[key] = (r.sales, r.reported_at, r.load_id)
    newest = incremental.latest_report_upsert(spark, odd).select(*REPORT_KEY, "sales", "reported_at", "load_id").collect()
    assert_same_rows([(*k, *v) for k, v in table.items()], newest)


def test_names_match_exactly_before_case_and_blanks(spark):
    names = spark.createDataFrame([("dairy", "lower"), ("Dairy", "upper"), ("DAIRY ", "loud"), ("Snacks", "s")], "item_type string, category string")
    df = spark.createDataFrame([("dairy",), (" dAiry",), ("DAIRY ",), ("snacks ",), ("Fish",), (None,)], "item_type string")
    got = {tuple(r) for r in facts.match_names(df, names, "item_type", ["category"]).collect()}
    assert got == {("dairy", "lower"), ("DAIRY ", "loud"), ("Snacks", "s"), ("Fish", None), (None, None)}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_matches_at_the_edges_of_the_interval(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        buys = [(0, hours(300), 1), (1, hours(0), 1), (2, hours(300), 2), (3, None, 1), (4, hours(300), None)]
        clicks = [(10, hours(300), 1), (11, hours(132), 1), (12, hours(132, -1), 1), (13, hours(300, 1), 1), (14, None, 1), (15, hours(299), None)]
        later = spark.createDataFrame(buys, "id int, ts timestamp_ntz, user long")
        earlier = spark.createDataFrame(clicks, "match int, ts timestamp_ntz, user long")
        got = {(r.id, r.match) for r in events.within_before(later, earlier, "user", "ts", 168).collect()}
        assert got == {(0, 10), (0, 11), (1, None), (2, None), (3, None), (4, None)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_sessions_equal_a_plain_walk(spark):
    draw = random.Random(5)
    rows = [(i, hours(draw.randint(0, 400) * 3, draw.choice([0, 0, 1])), draw.choice([1, 1, 1, 2, None]), draw.choice(["purchase", "click", None]), None, None) for i in range(150)]
    rows += [(900, None, 1, "click", 1.0, "")]
    expected = []
    for user in (1, 2):
        for ts, kind in sorted((r[1], r[3] == "purchase") for r in rows if r[2] == user and r[1]):
            if expected and expected[-1][0] == user and ts - expected[-1][2] <= dt.timedelta(hours=6):
                expected[-1] = (user, expected[-1][1], ts, expected[-1][3] + 1, expected[-1][4] + kind)
            else:
                expected.append((user, ts, ts, 1, int(kind)))
    assert_same_rows(events.sessions(spark.createDataFrame(rows, EVENTS)).collect(), expected)
