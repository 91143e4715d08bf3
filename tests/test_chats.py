import datetime as dt

from shopsight.plans import chats

SCHEMA = "session_id string, started_at timestamp_ntz, messages array<struct<role:string,content:string>>"


def saves(spark):
    # Made-up chat saves for the test.
    t = dt.datetime(2019, 1, 1, 10, 0)
    return spark.createDataFrame([
        ("s1", t, [("user", "q1"), ("assistant", "a1")]),
        ("s1", t + dt.timedelta(minutes=5), [("user", "q1"), ("assistant", "a1"), ("user", "q2")]),
        ("s2", t, [("system", "hello")]),
        ("s3", t + dt.timedelta(minutes=5), [("system", "x")] + [("user", f"u{i}") for i in range(7)]
         + [("User", "ignored")]),
    ], SCHEMA)


def test_upsert_keeps_latest_and_is_idempotent(spark):
    store = chats.upsert_chat_sessions(None, saves(spark))
    again = chats.upsert_chat_sessions(store, saves(spark))
    got = {r.session_id: r.message_count for r in store.collect()}
    assert got == {"s1": 3, "s2": 1, "s3": 9}
    assert sorted(map(str, again.collect())) == sorted(map(str, store.collect()))


def test_digest_turns_and_latest(spark):
    store = chats.upsert_chat_sessions(None, saves(spark))
    d = {r.session_id: r for r in chats.chat_session_digest(store).collect()}
    assert (d["s2"].questions_asked, d["s2"].user_messages, d["s2"].last_questions) == (0, 0, [])
    assert d["s3"].last_questions == ["u2", "u3", "u4", "u5", "u6"] and d["s3"].questions_asked == 4
    turns = chats.chat_turns(store).filter("session_id = 's1'").orderBy("turn").collect()
    assert [(t.turn, t.role, t.content) for t in turns] == [(1, "user", "q1"), (2, "assistant", "a1"),
                                                             (3, "user", "q2")]
    latest = chats.latest_chat_session(store).collect()
    assert [r.session_id for r in latest] == ["s1"]


def test_run_sql_over_views(spark):
    t = spark.createDataFrame([(1, "a"), (2, "b")], "x int, y string")
    out = chats.run_sql(spark, {"tiny": t}, "SELECT y FROM tiny WHERE x > :lo;", {"lo": 1}).collect()
    assert [r.y for r in out] == ["b"]


def test_turns_round_trip_to_sessions(spark, sf001):
    store = chats.store_from_sheets(spark, sf001)
    rebuilt = chats.sessions_from_turns(chats.chat_turns(store))
    want = {r.session_id: [tuple(m) for m in r.messages] for r in store.collect() if r.messages}
    got = {r.session_id: [tuple(m) for m in r.messages] for r in rebuilt.collect()}
    assert got == want


def test_session_id_from_start_time(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 1, 16, 21, 14, 18),)], "t timestamp_ntz")
    assert df.select(chats.session_id_for("t")).first()[0] == "session_20190116_211418"
