"""Declarative data-quality rules and their evaluation.

A rule is data: an id, a name and what makes a row pass. Row rules are a
boolean Column; a test against null counts as a failure. Uniqueness rules
fail every copy of a repeated value (two nulls are equal). Reference rules
fail a row whose key is null or absent from the parent, and are left out when
the parent is empty.

Evaluation shares scans: all row rules of a table are counted in one aggregate.
Each uniqueness or reference rule is one grouped count by value, whose failing
groups are summed. Nothing per row reaches the driver, and a value repeated on a
third of the rows is counted map-side like any other.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsight.session import ensure_checkpoint_dir

ROW, UNIQUE, REFERENCE = "row", "unique", "reference"


@dataclass(frozen=True)
class Rule:
    rule_id: str
    name: str
    kind: str = ROW
    condition: Column | None = None      # row rules: true when the row passes
    columns: tuple[str, ...] = ()        # unique: the value; empty means the whole row
    parent: DataFrame | None = field(default=None, compare=False)
    parent_col: str | None = None
    threshold: float = 100.0


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def not_null(rule_id: str, col: str, name: str | None = None) -> Rule:
    """Value present; an empty string passes."""
    return Rule(rule_id, name or f"{col} not null", ROW, F.col(col).isNotNull())


def unique(rule_id: str, col: str, name: str | None = None) -> Rule:
    return Rule(rule_id, name or f"{col} unique", UNIQUE, columns=(col,))


def unique_rows(rule_id: str, name: str = "no duplicate rows") -> Rule:
    return Rule(rule_id, name, UNIQUE, columns=())


def in_set(rule_id: str, col: str, values: list[str], name: str | None = None) -> Rule:
    """Exact, case-sensitive membership; null fails."""
    return Rule(rule_id, name or f"{col} in allowed values", ROW, F.col(col).isin(list(values)))


def references(rule_id: str, col: str, parent: DataFrame, parent_col: str | None = None,
               name: str | None = None) -> Rule:
    return Rule(rule_id, name or f"{col} exists in parent", REFERENCE, columns=(col,),
                parent=parent, parent_col=parent_col or col)


_OPS = {
    ">": lambda a, b: a > b, ">=": lambda a, b: a >= b,
    "<": lambda a, b: a < b, "<=": lambda a, b: a <= b,
}


def _not_nan(c: Column) -> Column:
    return ~F.isnan(c.cast("double"))


def bound(rule_id: str, col: str, op: str, value, name: str | None = None) -> Rule:
    """Compare a column with a constant (NaN fails, as does null)."""
    c = F.col(col)
    return Rule(rule_id, name or f"{col} {op} {value}", ROW, _OPS[op](c, F.lit(value)) & _not_nan(c))


def compare(rule_id: str, a: str, op: str, b: str, name: str | None = None) -> Rule:
    """Ordering between two columns."""
    ca, cb = F.col(a), F.col(b)
    return Rule(rule_id, name or f"{a} {op} {b}", ROW,
                _OPS[op](ca, cb) & _not_nan(ca) & _not_nan(cb))


def between(rule_id: str, col: str, lo, hi, name: str | None = None) -> Rule:
    c = F.col(col)
    return Rule(rule_id, name or f"{col} between {lo} and {hi}", ROW,
                c.between(F.lit(lo), F.lit(hi)) & _not_nan(c))


def holds(rule_id: str, name: str, condition: Column) -> Rule:
    """Any boolean expression as a row rule."""
    return Rule(rule_id, name, ROW, condition)


def is_true(c: str | Column) -> Column:
    return _c(c) == F.lit(True)


def implies(a: str | Column, b: str | Column) -> Column:
    return (~_c(a)) | _c(b)


def _passes(rule: Rule) -> Column:
    """Whether a row passes a row rule."""
    return F.coalesce(rule.condition, F.lit(False))


def _active(rules: list[Rule]) -> list[Rule]:
    """Drop reference rules whose parent table is empty (one check per
    parent table)."""
    empty: dict[int, bool] = {}
    for r in rules:
        if r.kind == REFERENCE and id(r.parent) not in empty:
            empty[id(r.parent)] = r.parent.isEmpty()
    return [r for r in rules if r.kind != REFERENCE or not empty[id(r.parent)]]


def _judged_values(df: DataFrame, rule: Rule) -> DataFrame:
    """Each value that a uniqueness or reference rule looks at, the number of its rows
    (``_n``) and whether they fail (``_fails``). Rows are counted before the parent's keys
    are joined, so a value that holds a third of the rows is one row there."""
    cols = list(rule.columns) or df.columns
    values = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    if rule.kind == UNIQUE:
        return values.withColumn("_fails", F.col("_n") > 1)
    known = rule.parent.select(F.col(rule.parent_col).alias("_known")).where("_known is not null").distinct()
    return (values.join(known, values[cols[0]] == known["_known"], "left")
            .withColumn("_fails", F.col("_known").isNull()).drop("_known"))


def _value_counts(df: DataFrame, rule: Rule) -> DataFrame:
    """Total and failing rows of a uniqueness or reference rule, as one row."""
    return _judged_values(df, rule).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("total_count"),
        F.coalesce(F.sum(F.when(F.col("_fails"), F.col("_n"))), F.lit(0)).alias("failed_count"))


def _pass_rate(total: Column, failed: Column) -> Column:
    """Percentage to 2 places, 0 for an empty table."""
    exact = (F.lit(100) * (total - failed)).cast("decimal(38,6)") / total
    return F.when(total > 0, F.round(exact, 2)).otherwise(0).cast("double")


def _result_rows(table_name: str, pieces: list[DataFrame]) -> DataFrame:
    counts = reduce(DataFrame.unionByName, pieces)
    t, f = F.col("total_count"), F.col("failed_count")
    passed = (t > 0) & ((t - f) * F.lit(100.0) >= F.col("_threshold") * t)
    return counts.select(
        F.lit(table_name).alias("table_name"), "rule_id", "rule_name",
        passed.alias("passed"), f.cast("long").alias("failed_count"),
        t.cast("long").alias("total_count"), _pass_rate(t, f).alias("pass_rate"),
        "_order")


def _in_rule_order(results: DataFrame) -> DataFrame:
    """Order rule-sized results (one row per rule) in one partition, which
    needs no sampling pass the way a global sort does."""
    return results.coalesce(1).sortWithinPartitions("_order").drop("_order")


def evaluate(df: DataFrame, table_name: str, rules: list[Rule]) -> DataFrame:
    """One result row per rule: failed and total rows, pass rate to 2 places,
    and passed when the table is not empty and the unrounded rate reaches the
    rule's threshold."""
    rules = _active(rules)
    pieces: list[DataFrame] = []
    counted = [r for r in rules if r.kind == ROW]
    if counted:
        one = df.agg(F.count(F.lit(1)).alias("_total"),
                     *[F.count_if(~_passes(r)).alias(f"_f{i}") for i, r in enumerate(counted)])
        stacked = F.inline(F.array(*[
            F.struct(F.lit(r.rule_id).alias("rule_id"), F.lit(r.name).alias("rule_name"),
                     F.col(f"_f{i}").alias("failed_count"), F.lit(float(r.threshold)).alias("_threshold"),
                     F.lit(rules.index(r)).alias("_order"))
            for i, r in enumerate(counted)]))
        pieces.append(one.select(F.col("_total").alias("total_count"), stacked))
    for r in rules:
        if r.kind != ROW:
            pieces.append(_value_counts(df, r).select(
                "total_count", F.lit(r.rule_id).alias("rule_id"), F.lit(r.name).alias("rule_name"), "failed_count",
                F.lit(float(r.threshold)).alias("_threshold"), F.lit(rules.index(r)).alias("_order")))
    if not pieces:
        return df.sparkSession.createDataFrame([], "table_name string, rule_id string, rule_name string, "
                                               "passed boolean, failed_count bigint, total_count bigint, "
                                               "pass_rate double")
    return _in_rule_order(_result_rows(table_name, pieces))


def batch_counts(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Additive per-batch parts of the row and reference rules: (rule_id,
    failed_count, total_count). Summed over batches they give the counts of
    all arrived rows."""
    rules = _active(rules)
    pieces = [_value_counts(df, r).select(F.lit(r.rule_id).alias("rule_id"), "failed_count", "total_count")
              for r in rules if r.kind == REFERENCE]
    counted = [r for r in rules if r.kind == ROW]
    if counted:
        one = df.agg(F.count(F.lit(1)).alias("_total"),
                     *[F.count_if(~_passes(r)).alias(f"_f{i}") for i, r in enumerate(counted)])
        stacked = F.inline(F.array(*[F.struct(F.lit(r.rule_id).alias("rule_id"), F.col(f"_f{i}").alias("failed_count"))
                                     for i, r in enumerate(counted)]))
        pieces.append(one.select(stacked, F.col("_total").alias("total_count")))
    if not pieces:
        return df.sparkSession.createDataFrame([], "rule_id string, failed_count bigint, total_count bigint")
    return reduce(DataFrame.unionByName, pieces)


def value_arrivals(stream: DataFrame, rules: list[Rule]) -> DataFrame:
    """For a stream, the state of every value that a uniqueness rule looks at: the number of its rows
    (``n``) and the first, last and summed arrival times of their batches. The value is kept as a 16-byte
    digest, nulls included. A row without a rule counts all rows."""
    keys = [F.struct(F.lit(None).cast("string").alias("rule_id"), F.lit(None).cast("binary").alias("key"))]
    for r in rules:
        if r.kind == UNIQUE:
            value = F.to_json(F.struct(*[F.col(c) for c in r.columns or stream.columns]), {"ignoreNullFields": "false"})
            keys.append(F.struct(F.lit(r.rule_id).alias("rule_id"), F.unhex(F.md5(value)).alias("key")))
    arrived = F.unix_millis(F.current_timestamp())  # the same for all rows of a batch
    return (stream.select(F.inline(F.array(*keys)), arrived.alias("at")).groupBy("rule_id", "key")
            .agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"), F.max("at").alias("last"),
                 F.sum(F.col("at").cast("decimal(20,0)")).alias("summed")))


def single_changes(touched: DataFrame) -> DataFrame:
    """How a batch changes the number of values that have one row only: (rule_id, singles, total_count),
    from the states of the values that the batch touched.

    A value stops being single when exactly one of its rows came earlier. Then all others came last, and only
    then do the arrival times add up to the first plus the last for each other row."""
    was_single = (F.col("first") < F.col("last")) & (
        F.col("summed") == F.col("first") + (F.col("n") - 1).cast("decimal(18,0)") * F.col("last"))
    change = F.when(F.col("n") == 1, 1).when(was_single, -1).otherwise(0)
    return touched.groupBy("rule_id").agg(
        F.sum(F.when(F.col("rule_id").isNotNull(), change)).alias("singles"),
        F.max(F.when(F.col("rule_id").isNull(), F.col("n"))).alias("total_count"))


def combine_counts(spark, table_name: str, rules: list[Rule], counts: DataFrame, singles: DataFrame) -> DataFrame:
    """Rule results of all batches from their parts: row and reference counts are summed, and all rows
    fail a uniqueness rule but those whose value is single."""
    rules = _active(rules)
    meta = spark.createDataFrame(
        [(r.rule_id, r.name, float(r.threshold), i, r.kind == UNIQUE) for i, r in enumerate(rules)],
        "rule_id string, rule_name string, _threshold double, _order int, _unique boolean")
    summed = counts.groupBy("rule_id").agg(F.sum("failed_count").alias("failed"), F.sum("total_count").alias("total"))
    single = singles.where("rule_id IS NOT NULL").groupBy("rule_id").agg(F.sum("singles").alias("singles"))
    arrived = singles.agg(F.coalesce(F.max("total_count"), F.lit(0)).alias("arrived"))  # one row
    rows = meta.join(summed, "rule_id", "left").join(single, "rule_id", "left").join(F.broadcast(arrived)).select(
        "rule_id", "rule_name", "_threshold", "_order",
        F.when(F.col("_unique"), F.col("arrived") - F.coalesce("singles", F.lit(0)))
        .otherwise(F.coalesce("failed", F.lit(0))).alias("failed_count"),
        F.when(F.col("_unique"), F.col("arrived")).otherwise(F.coalesce("total", F.lit(0))).alias("total_count"))
    return _in_rule_order(_result_rows(table_name, [rows]))


def failing_rows(df: DataFrame, rule: Rule, values: int | None = None) -> DataFrame:
    """The rows of ``df`` that fail ``rule``, with the table's own columns.
    For a uniqueness or reference rule, ``values`` keeps only that many failing
    values (each has a row at least), which are then broadcast: enough to sample
    ``values`` failing rows without joining every one."""
    if rule.kind == ROW:
        return df.filter(~_passes(rule))
    cols = list(rule.columns) or df.columns
    failing = _judged_values(df, rule).filter("_fails").select(*[F.col(c).alias(f"_d_{c}") for c in cols])
    if values is not None:
        failing = F.broadcast(failing.limit(values))
    cond = reduce(lambda a, b: a & b, [df[c].eqNullSafe(failing[f"_d_{c}"]) for c in cols])
    return df.join(failing, cond, "left_semi")


def failure_samples(df: DataFrame, table_name: str, rules: list[Rule], n: int = 5) -> DataFrame:
    """Per failing rule, up to ``n`` failing rows as JSON objects holding
    every column of the table (null written as JSON null).

    Row rules share one scan: each failing row is tagged with
    the ids of the rules it fails, and a ``row_number() <= n`` window per rule
    keeps ``n`` rows, which Spark applies per partition before the shuffle,
    so a rule failing on most rows still moves only a few of them.
    """
    rules = _active(rules)
    order = {r.rule_id: i for i, r in enumerate(rules)}
    row = F.struct(*[F.col(c) for c in df.columns]).alias("_row")
    tagged = []
    counted = [r for r in rules if r.kind == ROW]
    if counted:
        failed_ids = F.filter(F.array(*[F.when(~_passes(r), F.lit(r.rule_id)) for r in counted]),
                              lambda x: x.isNotNull())
        tagged.append(df.select(F.explode(failed_ids).alias("rule_id"), row))
    for r in rules:
        if r.kind != ROW:
            tagged.append(failing_rows(df, r, values=n).select(F.lit(r.rule_id).alias("rule_id"), row))
    if not tagged:
        return df.sparkSession.createDataFrame(
            [], "table_name string, rule_id string, sample_count int, sample_failures array<string>")
    samples = reduce(DataFrame.unionByName, tagged)
    pick = Window.partitionBy("rule_id").orderBy(F.xxhash64("_row"))
    kept = samples.withColumn("_n", F.row_number().over(pick)).filter(F.col("_n") <= n)
    as_json = F.to_json("_row", {"ignoreNullFields": "false"})
    rank = F.create_map(*[x for rid, i in order.items() for x in (F.lit(rid), F.lit(i))])
    out = (kept.groupBy("rule_id").agg(F.collect_list(as_json).alias("sample_failures"))
                .select(F.lit(table_name).alias("table_name"), "rule_id",
                        F.size("sample_failures").cast("int").alias("sample_count"), "sample_failures",
                        rank[F.col("rule_id")].alias("_order")))
    return _in_rule_order(out)


def with_failed_rules(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Every row of ``df`` with ``failed_rules``, the ids of the rules it fails in the order
    of ``rules``. Repeated and unknown values are found by grouped counts and stored before they
    meet the rows, so adaptive execution can split the partition of a value that many rows share."""
    ensure_checkpoint_dir(df.sparkSession)
    rules = _active(rules)
    out = df
    for r in rules:
        if r.kind == ROW:
            continue
        cols = list(r.columns) or df.columns
        failing = (_judged_values(df, r).where("_fails").select(F.struct(*cols).alias(f"_value_{r.rule_id}"))
                   .hint("rebalance").checkpoint())
        out = out.join(failing, F.struct(*[df[c] for c in cols]).eqNullSafe(failing[f"_value_{r.rule_id}"]), "left")
    failed = [F.when(~_passes(r) if r.kind == ROW else F.col(f"_value_{r.rule_id}").isNotNull(), F.lit(r.rule_id))
              for r in rules]
    return out.select(*[df[c] for c in df.columns], F.array_compact(F.array(*failed)).alias("failed_rules"))


def evaluate_by_load(df: DataFrame, table_name: str, rules: list[Rule], load: str = "load_no") -> DataFrame:
    """Each rule's outcome over the rows that each load brought, judged by what had arrived up
    to that load. ``df`` and the parents of the rules hold their load in column ``load``.

    A value repeats from the second row on, so its later loads fail whole and its first one if it
    holds it twice; a reference passes once its parent has arrived. Both are decided per value
    and load, after counting. Loads before the first parent row have no outcome."""
    pieces = []
    totals = df.groupBy(load).agg(F.count(F.lit(1)).alias("total_count"))
    row_rules = [r for r in rules if r.kind == ROW]
    if row_rules:
        counts = df.groupBy(load).agg(F.count(F.lit(1)).alias("total_count"), *[
            F.count_if(~_passes(r)).alias(r.rule_id) for r in row_rules])
        pieces.append(counts.unpivot([load, "total_count"], [r.rule_id for r in row_rules], "rule_id", "failed_count"))
    for r in rules:
        if r.kind == ROW:
            continue
        cols = list(r.columns) or [c for c in df.columns if c != load]
        values = df.groupBy(load, *cols).agg(F.count(F.lit(1)).alias("_n"))
        if r.kind == UNIQUE:
            first = F.min(load).over(Window.partitionBy(*cols))
            judged = values.withColumn("_fails", (F.col(load) > first) | (F.col("_n") > 1))
            rated = totals
        else:
            arrived = r.parent.groupBy(F.col(r.parent_col).alias("_parent")).agg(F.min(load).alias("_arrived"))
            judged = values.join(arrived, values[cols[0]] == arrived["_parent"], "left").withColumn(
                "_fails", F.coalesce(F.col("_arrived") > F.col(load), F.lit(True)))
            opened = r.parent.agg(F.min(load).alias("_opened"))
            rated = totals.join(opened, F.col(load) >= F.col("_opened")).drop("_opened")
        failed = judged.groupBy(load).agg(F.sum(F.when(F.col("_fails"), F.col("_n")).otherwise(0)).alias("failed_count"))
        pieces.append(rated.join(failed, load).select(load, "total_count", F.lit(r.rule_id).alias("rule_id"), "failed_count"))
    t, f = F.col("total_count"), F.col("failed_count")
    return reduce(DataFrame.unionByName, pieces).select(
        load, F.lit(table_name).alias("table_name"), "rule_id", t, f, _pass_rate(t, f).alias("pass_rate"))


def pass_trend(results: DataFrame, load: str = "load_no") -> DataFrame:
    """Add ``trend``: whether the exact pass rate of a rule rose (cleaner), fell (dirtier) or
    stayed the same since the nearest earlier load that has one."""
    series = Window.partitionBy("table_name", "rule_id").orderBy(load)
    total, passed = F.col("total_count"), F.col("total_count") - F.col("failed_count")

    def crossed(a: Column, b: Column) -> Column:  # fractions compare exactly as cross products
        return a.cast("decimal(18,0)") * b.cast("decimal(18,0)")
    now = crossed(passed, F.lag(total).over(series))
    before = crossed(F.lag(passed).over(series), total)
    return results.withColumn("trend", F.when(before.isNull(), "first").when(now > before, "cleaner")
                              .when(now < before, "dirtier").otherwise("same"))


def table_summary(results: DataFrame) -> DataFrame:
    """Per table: rules total, passed and failed, and ALL CLEAR (0 failed),
    WARNINGS (1-2) or CRITICAL (3 or more)."""
    g = results.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rules_total"),
        F.count_if(F.col("passed")).alias("rules_passed"))
    failed = F.col("rules_total") - F.col("rules_passed")
    return g.select("table_name", "rules_total", "rules_passed", failed.alias("rules_failed"),
                    F.when(failed == 0, "ALL CLEAR").when(failed <= 2, "WARNINGS")
                     .otherwise("CRITICAL").alias("status"))


def scorecard(results: DataFrame) -> DataFrame:
    """Per table CLEAN / WARN / FAIL at the same cut-offs, plus an OVERALL
    row: ALL CLEAR when no rule failed anywhere, else ISSUES FOUND."""
    per_table = table_summary(results)
    per_table = per_table.withColumn(
        "status", F.when(F.col("rules_failed") == 0, "CLEAN")
                   .when(F.col("rules_failed") <= 2, "WARN").otherwise("FAIL"))
    overall = per_table.agg(
        F.coalesce(F.sum("rules_total"), F.lit(0)).cast("long").alias("rules_total"),
        F.coalesce(F.sum("rules_passed"), F.lit(0)).cast("long").alias("rules_passed"),
        F.coalesce(F.sum("rules_failed"), F.lit(0)).cast("long").alias("rules_failed"),
    ).select(F.lit("OVERALL").alias("table_name"), "rules_total", "rules_passed", "rules_failed",
             F.when(F.col("rules_failed") == 0, "ALL CLEAR").otherwise("ISSUES FOUND").alias("status"))
    return per_table.unionByName(overall)
