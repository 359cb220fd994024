"""Streaming jobs give the batch result, survive restarts and never double count."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playrank.operators import sessions as batch
from playrank.streaming import interactions as sl
from playrank.streaming import session_table
from playrank.streaming import sessions as ss
from playrank.streaming.session_table import SessionTable

SCHEMA = ("session_id long, user_id string, game_id long, started_at timestamp_ntz, "
          "minutes_played int, platform string, received_at timestamp_ntz")
T0 = dt.datetime(2016, 1, 1)


def _session_rows():
    # Made-up telemetry: repeats, corrections, open sessions, a very late row and a hot game.
    h = dt.timedelta(hours=1)
    d = dt.timedelta(days=1)
    first = [
        (1, "a", 10, T0, 30, "linux", T0 + h),
        (1, "a", 10, T0, 30, "linux", T0 + h),            # repeated delivery
        (2, "a", 10, T0 + d, None, "mac", T0 + d + h),     # still open
        (3, "b", 20, T0, 15, None, T0 + 2 * h),
    ] + [(100 + i, f"u{i}", 99, T0 + d, 5, "windows", T0 + d + 2 * h) for i in range(30)]
    second = [
        (2, "a", 10, T0 + d, 45, "mac", T0 + 3 * d),      # correction closes session 2
        (1, "a", 10, T0, 35, "linux", T0 + 4 * d),        # correction of session 1
        (4, "b", 20, T0 - 40 * d, 50, "linux", T0 + 5 * d),   # more than 35 days late
        (5, "c", 10, T0 + 2 * d, 20, "linux", T0 + 5 * d),
    ]
    return first, second


def _write(spark, rows, path):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(path)


def _stream(spark, path):
    return spark.readStream.schema(SCHEMA).parquet(path)


def _run(q):
    for x in (q if isinstance(q, list) else [q]):
        x.awaitTermination()


def test_totals_and_upserts_resume_without_double_counting(spark, tmp_path):
    first, second = _session_rows()
    src = f"{tmp_path}/src"
    _write(spark, first, src)
    base = f"{tmp_path}/run"
    _run(ss.stream_session_totals(_stream(spark, src), f"{base}/totals", f"{base}/ck_t"))
    _run(ss.upsert_session_corrections(_stream(spark, src), f"{base}/table", f"{base}/ck_u"))
    _write(spark, second, src)
    for _ in range(2):   # a restart that finds new rows, then one that finds none
        _run(ss.stream_session_totals(_stream(spark, src), f"{base}/totals", f"{base}/ck_t"))
        _run(ss.upsert_session_corrections(_stream(spark, src), f"{base}/table", f"{base}/ck_u"))
    schema = spark.createDataFrame([], SCHEMA).schema
    all_rows = spark.createDataFrame(first + second, SCHEMA)
    cur = batch.current_sessions(all_rows)
    expected = sorted(tuple(r) for r in cur.groupBy("user_id", "game_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(F.when(F.col("minutes_played").isNull(), 1).otherwise(0)).alias("open_sessions"),
        F.coalesce(F.sum("minutes_played"), F.lit(0)).alias("minutes")).collect())
    got = sorted(tuple(r) for r in ss.session_totals(spark, f"{base}/totals", schema).collect())
    assert got == expected
    assert ("a", 10, 2, 0, 80) in got
    table = ss.current_session_table(spark, f"{base}/table", all_rows.schema)
    assert sorted(tuple(r) for r in table.collect()) == sorted(tuple(r) for r in cur.collect())


def test_session_table_survives_compaction_replay_and_stops(spark, tmp_path, monkeypatch):
    first, second = _session_rows()
    frame = lambda rows: spark.createDataFrame(rows, SCHEMA)
    shown = lambda df: sorted((tuple(r) for r in df.collect()), key=str)

    def check(table, rows):
        cur = batch.current_sessions(frame(rows))
        assert shown(table.read()) == shown(cur)
        assert shown(table.totals()) == shown(cur.groupBy("user_id", "game_id").agg(
            F.count("*"), F.count_if(F.col("minutes_played").isNull()), F.coalesce(F.sum("minutes_played"), F.lit(0))))

    table = SessionTable(spark, f"{tmp_path}/table", frame([]).schema)
    check(table, [])
    table.compact()
    table.merge(frame(first), "a", 0)
    table.merge(frame(second), "a", 0)      # a replay under the same number changes nothing
    check(table, first)

    def stop(*args):
        raise RuntimeError("made-up stop")

    for step in (table.compact, lambda: table.merge(frame(second), "a", 1)):   # stopped after writing data, before its note
        with monkeypatch.context() as m, pytest.raises(RuntimeError):
            m.setattr(session_table, "write_note", stop)
            step()
        check(table, first)
    table.compact()
    snapshot, batches = table.state()
    assert batches == [] and spark.read.parquet(snapshot["sessions"]).count() == table.read().count()
    table.compact()
    assert table.state() == (snapshot, [])
    check(table, first)
    table.merge(frame(first), "a", 0)       # a replay after the compaction
    table.merge(frame(second), "a", 1)
    table.merge(frame(first + second[:1]), "b", 0)   # older versions and repeats, from another stream
    check(table, first + second)
    moved = [(1, "z", 77, T0, 9, None, T0 + dt.timedelta(days=9))]   # a correction to another member and game
    table.merge(frame(moved), "b", 1)
    before = table.read()
    table.compact()
    assert shown(before) == shown(table.read())      # a reader that started earlier still finds its files
    check(table, first + second + moved)


def test_daily_minutes_drop_rows_beyond_the_lateness_bound(spark, tmp_path):
    first, second = _session_rows()
    src = f"{tmp_path}/src"
    _write(spark, first, src)
    _write(spark, second, src)
    base = f"{tmp_path}/run"
    _run(ss.stream_daily_game_minutes(_stream(spark, src), f"{base}/daily", f"{base}/ck", 35))
    got = {(r.day, r.game_id): (r.sessions, r.minutes)
           for r in ss.daily_game_minutes(spark, f"{base}/daily").collect()}
    day0, day1, day2 = T0.date(), (T0 + dt.timedelta(days=1)).date(), (T0 + dt.timedelta(days=2)).date()
    assert got == {(day0, 10): (1, 35), (day0, 20): (1, 15), (day1, 10): (1, 45),
                   (day1, 99): (30, 150), (day2, 10): (1, 20)}


def test_daily_minutes_follow_a_correction_to_another_game_and_day(spark, tmp_path):
    at = lambda day: T0 + dt.timedelta(days=day)
    rows = [(n, "a", 10, at(0), 30, "mac", at(1)) for n in range(8)]
    moved = [(n, "a", 20, at(2), 50, "mac", at(3)) for n in range(8)]
    src, base = f"{tmp_path}/src", f"{tmp_path}/run"
    _write(spark, rows + moved, src)
    _run(ss.stream_daily_game_minutes(_stream(spark, src), f"{base}/daily", f"{base}/ck", 35))
    got = [tuple(r) for r in ss.daily_game_minutes(spark, f"{base}/daily").collect()]
    assert got == [(at(2).date(), 20, 8, 400)]


def test_incremental_append_is_exactly_once(spark, tmp_path):
    src = f"{tmp_path}/lines"
    schema = "line_no long, line string"
    spark.createDataFrame([(1, "u1,A,play,1"), (2, "")], schema).write.mode("append").parquet(src)
    base = f"{tmp_path}/run"
    _run(sl.incremental_interaction_append(spark.readStream.schema(schema).parquet(src),
                                           f"{base}/table", f"{base}/ck"))
    spark.createDataFrame([(3, 'u2,"B, C",play,2.5')], schema).write.mode("append").parquet(src)
    for _ in range(2):
        _run(sl.incremental_interaction_append(spark.readStream.schema(schema).parquet(src),
                                               f"{base}/table", f"{base}/ck"))
    got = sorted(tuple(r) for r in spark.read.parquet(f"{base}/table").collect())
    assert got == [(1, "u1", "A", "play", 1.0), (3, "u2", "B, C", "play", 2.5)]


def test_time_arithmetic_ignores_the_session_time_zone(spark):
    # Made-up sessions; the first starts inside a daylight-saving gap of New York.
    rows = [(1, "a", 10, dt.datetime(2016, 3, 13, 2, 42, 4), 50, "mac", dt.datetime(2016, 4, 20, 3, 0)),
            (2, "a", 10, dt.datetime(2016, 6, 21, 16, 52, 30), 96, "mac", dt.datetime(2016, 6, 21, 18, 0)),
            (3, "b", 11, dt.datetime(2016, 12, 29, 23, 45, 20), None, None, dt.datetime(2016, 12, 30, 1, 0))]
    df = spark.createDataFrame(rows, SCHEMA)
    results = []
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ["UTC", "America/New_York"]:
            spark.conf.set("spark.sql.session.timeZone", tz)
            decayed = sorted(tuple(r) for r in batch.time_decayed_preferences(df, 30.0).collect())
            late = sorted(tuple(r) for r in batch.late_session_audit(df, 24.0).collect())
            results.append((decayed, late))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert results[0] == results[1]
    late = results[0][1]
    assert [r[0] for r in late] == [1]
    assert late[0][-1] == (dt.datetime(2016, 4, 20, 3, 0) - dt.datetime(2016, 3, 13, 3, 32, 4)).total_seconds() / 3600
