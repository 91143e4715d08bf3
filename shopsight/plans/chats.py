"""The analyst chat log and ad-hoc SQL over the warehouse.

Each save of a chat session holds its whole message list so far. The store
keeps one row per session, its latest save, so merging is an upsert by
session id that gives the same store whatever the order of the saves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.operators.merge import latest_per_key
from shopsight.sources.sheets import Sheets
from shopsight.sources.keyed import KeyedTable
from shopsight.sources.warehouse import Warehouse

RECENT_QUESTIONS = 5
STORE_TABLE = "conversation_log"

# DuckDB statements of the chat-log queries over the saved chats.
UPSERT_CHAT_SESSIONS_SQL = """
SELECT session_id, arg_max(started_at, (started_at, len(messages))) AS started_at,
       arg_max(messages, (started_at, len(messages))) AS messages,
       CAST(len(arg_max(messages, (started_at, len(messages)))) AS INTEGER) AS message_count
FROM analyst_chats GROUP BY session_id
"""

CHAT_TURNS_SQL = f"""
SELECT session_id, CAST(t.i AS INTEGER) AS turn, messages[t.i].role AS role, messages[t.i].content AS content
FROM ({UPSERT_CHAT_SESSIONS_SQL}) s, range(1, len(s.messages) + 1) AS t(i)
"""

LATEST_CHAT_SESSION_SQL = f"""
SELECT session_id, started_at, message_count FROM ({UPSERT_CHAT_SESSIONS_SQL}) s
ORDER BY started_at DESC, session_id ASC LIMIT 1
"""

CHAT_SESSION_DIGEST_SQL = f"""
WITH s AS (SELECT session_id, messages,
                  list_transform(list_filter(messages, lambda m: m.role = 'user'), lambda m: m.content) AS q
           FROM ({UPSERT_CHAT_SESSIONS_SQL}) x)
SELECT session_id, CAST(len(messages) // 2 AS INTEGER) AS questions_asked, CAST(len(q) AS INTEGER) AS user_messages,
       CASE WHEN len(q) = 0 THEN CAST([] AS VARCHAR[]) ELSE q[greatest(len(q) - 4, 1):] END AS last_questions
FROM s
"""


def latest_saves(saves: DataFrame) -> DataFrame:
    """Per session id, the save with the greatest started_at, then the most
    messages, with message_count."""
    picked = latest_per_key(saves.select("session_id", "started_at", "messages"), "session_id",
                            [F.col("started_at"), F.size("messages")])
    return picked.withColumn("message_count", F.size("messages").cast("int"))


def upsert_chat_sessions(store: DataFrame | None, saves: DataFrame) -> DataFrame:
    """Merge saves into the store by session id; the latest save wins, and
    applying the same saves again changes nothing."""
    rows = saves.select("session_id", "started_at", "messages")
    if store is not None:
        rows = store.select("session_id", "started_at", "messages").unionByName(rows)
    return latest_saves(rows)


def save_chat_sessions(spark: SparkSession, warehouse: str, saves: DataFrame) -> DataFrame:
    """Upsert saves into the warehouse's chat store and return it. Only the saved sessions are written."""
    store = KeyedTable(Warehouse(spark, warehouse), STORE_TABLE, "session_id")
    earlier = store.read_keys(saves) if store.exists() else None
    store.upsert(upsert_chat_sessions(earlier, saves))
    return store.read()


def chat_turns(store: DataFrame) -> DataFrame:
    """One row per message of each stored list: turn 1 upwards, role and
    content exactly as stored."""
    return store.select("session_id", F.posexplode("messages").alias("_pos", "_m")).select(
        "session_id", (F.col("_pos") + 1).cast("int").alias("turn"),
        F.col("_m.role").alias("role"), F.col("_m.content").alias("content"))


def sessions_from_turns(turns: DataFrame) -> DataFrame:
    """Rebuild each session's message list from its turn rows (session_id,
    turn, role, content), in turn order."""
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "content")))
    return turns.groupBy("session_id").agg(
        F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["content"].alias("content")))
        .alias("messages"))


def save_chat_turns(spark: SparkSession, warehouse: str, turns: DataFrame, times: DataFrame) -> DataFrame:
    """Rebuild the sessions of ``turns``, each saved at its ``started_at`` in ``times``, and
    let them replace their earlier rows in the chat store. Other sessions keep theirs, and
    saving the same turns again changes nothing. Returns the store."""
    rebuilt = sessions_from_turns(turns).join(times.select("session_id", "started_at"), "session_id")
    store = KeyedTable(Warehouse(spark, warehouse), STORE_TABLE, "session_id")
    store.upsert(latest_saves(rebuilt))
    return store.read()


def session_id_for(started: str | Column) -> Column:
    """A new session's id: 'session_' and its start time as yyyyMMdd_HHmmss."""
    c = F.col(started) if isinstance(started, str) else started
    return F.concat(F.lit("session_"), F.date_format(c, "yyyyMMdd_HHmmss"))


def latest_chat_session(store: DataFrame) -> DataFrame:
    """The session saved last (ties by the smallest id)."""
    return (store.orderBy(F.col("started_at").desc(), F.col("session_id").asc())
            .limit(1).select("session_id", "started_at",
                             F.size("messages").cast("int").alias("message_count")))


def chat_session_digest(store: DataFrame, n: int = RECENT_QUESTIONS) -> DataFrame:
    """Per session: questions_asked as half the message count rounded down
    (even when a list opens with a system turn or lacks a reply), the user
    messages, and the contents of the last ``n`` of them in order."""
    users = F.filter("messages", lambda m: m["role"] == F.lit("user"))
    count = F.size(users)
    start = F.greatest(count - F.lit(n) + F.lit(1), F.lit(1))
    last = F.when(count > 0, F.transform(F.slice(users, start, F.least(count, F.lit(n))),
                                         lambda m: m["content"])).otherwise(F.array().cast("array<string>"))
    return store.select("session_id",
                        F.floor(F.size("messages") / 2).cast("int").alias("questions_asked"),
                        count.cast("int").alias("user_messages"),
                        last.alias("last_questions"))


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, tables: dict[str, DataFrame], sql: str, args: dict | None = None) -> DataFrame:
    """Run a trusted query over the given tables, registered as views; the
    text runs as a subquery so only a query (not a command) is accepted."""
    register_views(spark, tables)
    return spark.sql(f"SELECT * FROM ({sql.strip().rstrip(';')} \n) AS result", args=args)


def store_from_sheets(spark: SparkSession, root: str) -> DataFrame:
    return upsert_chat_sessions(None, Sheets(spark, root).analyst_chats)


def run_upsert_chat_sessions(spark: SparkSession, root: str) -> DataFrame:
    return store_from_sheets(spark, root)


def run_chat_turns(spark: SparkSession, root: str) -> DataFrame:
    return chat_turns(store_from_sheets(spark, root))


def run_latest_chat_session(spark: SparkSession, root: str) -> DataFrame:
    return latest_chat_session(store_from_sheets(spark, root))


def run_chat_session_digest(spark: SparkSession, root: str) -> DataFrame:
    return chat_session_digest(store_from_sheets(spark, root))
