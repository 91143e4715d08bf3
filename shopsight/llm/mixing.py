"""Mix sources to target weights without sorting any documents.

Every source gets a budget of words. A source repeats whole as often as its
budget allows; for the rest, it takes the documents whose hash lies below a
threshold. The threshold comes from nested histograms: the words of a source
are summed by the leading bits of the hash, the running sum shows in which
bucket the budget ends, and only that bucket is divided again by the next bits.

Everything is DataFrame operations. The histograms are partial sums, so a source
that holds most rows costs no more than others. A null text has size 0; a null
source is a source of its own, last in order; identical rows share one hash and
so one decision. An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.llm.common import read_table, settled, small_side

WORD = r"[^\x20\x09-\x0D]+"
BITS, LEVELS = 12, 3  # the last histogram tells apart 2 ** 36 hash ranges


def size_of(text_col: str) -> Column:
    """Number of words of a text (null: 0)."""
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")


def place_of(id_col: str, text_col: str) -> Column:
    """Place of a document in its source's order of hashes: a number of BITS * LEVELS bits."""
    return F.shiftrightunsigned(F.xxhash64(id_col, text_col), 64 - BITS * LEVELS)


def source_targets(sized: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Words each source may give: its share by weight of all words, at most
    ``most`` times its own, the excess going to the others by weight.

    Works on one row per source. With sources sorted by the share at which they
    reach their limit, the common level is found where the first one stays below it.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everywhere = Window.partitionBy(F.lit(0))
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    level = ((F.sum("source_size").over(everywhere)
              - F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
    return (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
            .withColumn("limit", F.col("source_size") * most)
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level")))
                        .over(everywhere))
            .select("source", "source_size",
                    F.coalesce(F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")),
                               F.col("limit").cast("double")).alias("target")))


def thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: how often it repeats whole, and below which place its documents
    are taken once more."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    found = targets.withColumn("repeats", whole.cast("long")).select(
        "source", "source_size", "target", "repeats", F.lit(0).cast("long").alias("bucket"),
        (F.col("target") - F.col("repeats") * F.col("source_size")).alias("budget"))
    running = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    kept = ["source_size", "target", "repeats"]
    for level in range(1, LEVELS + 1):
        open_bucket = small_side(settled(found)).withColumnRenamed("source", "_source").withColumnRenamed("bucket", "_in")
        shift = BITS * (LEVELS - level)
        histogram = (sized.join(open_bucket, F.col("source").eqNullSafe(F.col("_source"))
                                & (F.shiftright("place", shift + BITS) == F.col("_in")))
                     .groupBy("source", *kept, "budget", F.shiftright("place", shift).alias("bucket"))
                     .agg(F.sum("size").alias("words")))
        found = (histogram.withColumn("upto", F.sum("words").over(running))
                 .where((F.col("upto") >= F.col("budget")) & (F.col("upto") - F.col("words") < F.col("budget"))
                        | (F.col("budget") <= 0) & (F.col("upto") == F.col("words")))
                 .groupBy("source", *kept)
                 .agg(F.min(F.struct("bucket", (F.col("budget") - F.col("upto") + F.col("words")).alias("budget"),
                                     "words")).alias("end"))
                 .select("source", *kept, "end.bucket", "end.budget", "end.words"))
    # The last bucket is taken if that brings the source nearer to its target.
    nearer = F.when(F.col("budget") * 2 > F.col("words"), F.col("bucket") + 1).otherwise(F.col("bucket"))
    return found.select("source", *kept, F.when(F.col("budget") > 0, nearer)
                        .otherwise(F.col("bucket")).alias("below"))


def mix_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> tuple[DataFrame, DataFrame]:
    """The documents' ids, sources, sizes and places, and the thresholds of each source."""
    sized = settled(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                                size_of(text_col).alias("size"), place_of(id_col, text_col).alias("place")))
    return sized, settled(thresholds(sized, settled(source_targets(sized, weights, most))))


def with_repeats(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``copies`` to rows that have a source, a size and a place: how often the mix takes each."""
    side = small_side(plan).withColumnRenamed("source", "_source")
    return (sized.join(side, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
            .withColumn("copies", F.coalesce(F.col("repeats") + (F.col("place") < F.col("below")).cast("long"),
                                             F.lit(0).cast("long"))))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """The mixed documents themselves, with their own columns: each row as often as the mix takes it."""
    _, plan = mix_plan(docs, id_col, text_col, source_col, weights, most)
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"),
                       place_of(id_col, text_col).alias("place"))
    taken = with_repeats(rows, plan).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")


def run_source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its size, its source's size and target, and the words the mix takes of it."""
    sized, plan = mix_plan(read_table(spark, sf_dir, "documents"))
    return with_repeats(sized, plan).select("doc_id", "size", "source_size", "target",
                                            (F.col("size") * F.col("copies")).alias("taken"))
