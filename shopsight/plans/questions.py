"""Questions to the warehouse: one at a time, or all SQL replies of the stored analyst chats."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import batched

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shopsight.plans.chats import chat_turns
from shopsight.sources.warehouse import Warehouse

DATABASE = "warehouse"
OUTCOMES = "reply_outcomes"


def publish_views(wh: Warehouse, tables: list[str], database: str = DATABASE) -> None:
    """Make ``tables`` readable in SQL as ``database.table``, replacing views of those names."""
    wh.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for table in tables:
        wh.spark.sql(f"CREATE OR REPLACE VIEW {database}.{table} AS {wh.sql(table)}")


@contextmanager
def time_limit(spark: SparkSession, seconds: float) -> Iterator[None]:
    """Cancel the jobs that this thread starts inside, once ``seconds`` have passed; what runs then fails.
    Jobs of other threads go on."""
    context, tag, over = spark.sparkContext, f"limit-{uuid.uuid4().hex}", threading.Event()

    def cancel() -> None:
        while not over.is_set():  # a query may start further jobs
            context.cancelJobsWithTag(tag)
            over.wait(1)
    timer = threading.Timer(seconds, cancel)
    context.addJobTag(tag)
    timer.start()
    try:
        yield
    finally:
        over.set()
        timer.cancel()
        context.removeJobTag(tag)


def require_query(spark: SparkSession, sql: str | None) -> None:
    """Fail unless ``sql`` is one query. Spark runs commands at once, so the text is first explained as the
    body of a view, which only a single query can be. That parses it and runs nothing."""
    spark.sql(f"EXPLAIN CREATE TEMPORARY VIEW reply AS\n{sql or ''}")


def answer(wh: Warehouse, sql: str) -> DataFrame:
    """The rows of one query over the tables of the warehouse, named ``warehouse.TABLE`` in it."""
    publish_views(wh, wh.tables())
    require_query(wh.spark, sql)
    return wh.spark.sql(sql)


def question_prompt(wh: Warehouse, question: str) -> str:
    """A request to a text model to answer ``question`` with a query: names the tables and their columns."""
    tables = [f"{DATABASE}.{t}({', '.join(f'{c} {kind}' for c, kind in wh.read(t).dtypes)})" for t in wh.tables()]
    return "\n".join(["Write one Spark SQL query that answers the question. Reply with the query alone.",
                      "", "Tables:", *tables, "", f"Question: {question}"])


def count_rows(spark: SparkSession, sql: str | None, seconds: float = 600) -> int | None:
    """The rows that the query ``sql`` returns; None unless it is one query that runs within ``seconds``.

    The rows are counted while all their columns are computed, since a plain count would leave
    out columns that fail."""
    try:
        require_query(spark, sql)
        counted = Observation()
        rows = spark.sql(sql).observe(counted, F.count(F.lit(1)).alias("rows"))
        with time_limit(spark, seconds):
            rows.write.format("noop").mode("overwrite").save()
        return counted.get["rows"]
    except (PySparkException, Py4JJavaError):  # a cancelled job raises the latter
        return None


def ask_warehouse(store: DataFrame, wh: Warehouse, tables: list[str], at_once: int = 4, block: int = 1000,
                  seconds: float = 600) -> DataFrame:
    """One row per assistant message of the chat store: the message before it, whether its SQL
    ran over the views of ``tables``, and how many rows it returned. Each distinct text runs once,
    ``at_once`` at a time and for ``seconds`` at most; outcomes are stored in blocks, so the number of texts isn't limited."""
    spark = store.sparkSession
    publish_views(wh, tables)
    turns = chat_turns(store)
    before = turns.select("session_id", (F.col("turn") + 1).alias("turn"), F.col("content").alias("question"))
    replies = turns.where(F.col("role") == "assistant").join(before, ["session_id", "turn"], "left")
    schema = "content string, row_count bigint"
    wh.replace(spark.createDataFrame([], schema), OUTCOMES)
    texts = replies.select("content").where(F.col("content").isNotNull()).distinct()
    with ThreadPoolExecutor(at_once) as pool:
        for number, rows in enumerate(batched(texts.toLocalIterator(), block)):
            sql = [r.content for r in rows]
            counts = pool.map(lambda text: count_rows(spark, text, seconds), sql)
            wh.append(spark.createDataFrame(list(zip(sql, counts, strict=True)), schema), OUTCOMES, f"block-{number}")
    return replies.join(wh.read(OUTCOMES), "content", "left").select(
        "session_id", "turn", "question", F.when(F.col("row_count").isNull(), "failed").otherwise("ran").alias("status"),
        "row_count")
