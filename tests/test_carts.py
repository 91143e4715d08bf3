"""Abandoned carts over sessions that arrive late, twice, and after a stop."""

import datetime as dt
import random

from helpers import rows
from shopsight.schemas import SESSIONS
from shopsight.sources.warehouse import Warehouse
from shopsight.streaming import carts


def test_late_purchases_settle_carts(spark, scratch):
    rng, start = random.Random(3), dt.datetime(2019, 3, 1)
    made = [(rng.choice([f"s{k}", None]), rng.choice(["a", "b", None]), start + dt.timedelta(minutes=rng.randrange(30 * 1440)),
             1, "Mobile", 1, rng.choice([0, 1, 1, None]), 0, rng.choice([0] * 9 + [1, None])) for k in range(240)]
    made += [("edge", "c", start, 1, "Mobile", 1, 1, 0, 0), ("next day", "c", start + dt.timedelta(hours=24), 1, "Mobile", 1, 0, 0, 1),
             ("too early", "c", start - dt.timedelta(microseconds=1), 1, "Mobile", 1, 1, 0, 0), ("no time", "c", None, 1, "Mobile", 1, 1, 0, 0)]
    bought = [(m[1], m[2]) for m in made if m[2] and m[8] != 0]
    want = {(s, c, t) for s, c, t, _, _, _, cart, _, _ in made if c and t and cart != 0
            and not any(c == who and t <= when <= t + dt.timedelta(hours=24) for who, when in bought)}
    rng.shuffle(made)
    for part in (made[:80], made[60:160], made[160:]):  # some rows arrive twice
        spark.createDataFrame(part, SESSIONS).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        found = carts.stream_abandoned_carts(spark, f"{scratch}/in", f"{scratch}/wh", f"{scratch}/checkpoint")
    assert ("too early", "c", start - dt.timedelta(microseconds=1)) in want and ("edge", "c", start) not in want
    assert rows(found) == rows(spark.createDataFrame(sorted(want, key=str), found.schema))


def test_small_files_share_a_batch(spark, scratch):
    start = dt.datetime(2019, 3, 1)  # made-up sessions
    made = [(f"s{k}", "a", start + dt.timedelta(days=k), 1, "Mobile", 1, 1, 0, 0) for k in range(20)]
    spark.createDataFrame(made, SESSIONS).repartition(5).write.parquet(f"{scratch}/in")
    assert carts.stream_abandoned_carts(spark, f"{scratch}/in", f"{scratch}/wh", f"{scratch}/checkpoint").count() == 20
    assert Warehouse(spark, f"{scratch}/wh").notes(carts.CARTS_TABLE).get("last_change") is None  # one write, no later changes
