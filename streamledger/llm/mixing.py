r"""One training mix from many sources at target weights, by weighted fair queueing.

Every source's documents queue in shuffled order. A document finishes at the virtual time
``tokens of its source up to and including it / target tokens of the source``, so all sources
use up their targets at time one, when the mix has spent its whole budget. The mix is all
documents sorted by finish time up to that point; a source that must give more than it has
queues again. A document in progress at time one is taken if at least half of it fits, so a
source misses its target by at most half a document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: A source's numbers are dealt out in so many copies, so that no task joins all of a large source.
SPREAD = 32


def running_total(rows: DataFrame, order: Sequence[str], group: Sequence[str] = (), name: str = "before") -> DataFrame:
    """Add the sum of ``size`` over the rows ahead of each row of its ``group``.

    Rows are sorted by ranges of group and order, summed up within each range, and moved on
    by the totals of earlier ranges: one row per range and group.
    """
    keys = [*group, *order]
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_place")
    ).checkpoint()
    ahead = Window.partitionBy("_range", *group).orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    totals = [F.col(x).alias(f"_{x}") for x in group]
    ranges = placed.groupBy(F.col("_range").alias("_from"), *totals).agg(F.sum("size").alias("_sum"))
    earlier = Window.partitionBy(*[f"_{x}" for x in group]).orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_earlier", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
    same = F.col("_range") == F.col("_from")
    for x in group:
        same &= F.col(x) == F.col(f"_{x}")
    within = F.coalesce(F.sum("size").over(ahead), F.lit(0))
    return placed.withColumn("_within", within).join(ranges, same).select(
        *rows.columns, (F.col("_earlier") + F.col("_within")).alias(name)
    )


def source_targets(sizes: DataFrame, weights: Sequence[int] = (5, 2, 1), most: int = 3) -> DataFrame:
    """Target of each row of ``sizes(source, source_size)``: all sizes together, shared by weight.

    Sources in order of their names, null last, take the weights in turn. None gets more than
    ``most`` times its size; what it cannot use goes to the others by weight. With the sources
    in order of how soon they are full, the share of one unit of weight is the largest that is
    left after any number of full ones. The windows see one row per source.
    """
    everything = Window.partitionBy()
    named = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.row_number().over(named)
    cycle = F.array(*map(F.lit, weights))
    rows = sizes.select(
        "source", "source_size", turn.alias("turn"), F.element_at(cycle, (turn - 1) % len(weights) + 1).alias("weight"),
    ).withColumn("full", F.col("source_size") * most)
    fuller = Window.orderBy(F.col("full") / F.col("weight"), "turn").rowsBetween(Window.unboundedPreceding, -1)

    def left(column: str, whole: str) -> Column:
        return F.sum(whole).over(everything) - F.coalesce(F.sum(column).over(fuller), F.lit(0))

    rows = rows.withColumn("share", left("full", "source_size") / left("weight", "weight"))
    target = F.least(F.col("full").cast("double"), F.col("weight") * F.max("share").over(everything))
    return rows.select("source", "source_size", "turn", target.alias("target"))


def queues(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), most: int = 3) -> DataFrame:
    """Every row of ``docs(doc_id, text, source)`` with its size in words, its source's numbers and its place in the queue.

    The shuffle follows from id and text, so it is the same on every run. A null text has no words.
    """
    rows = docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("text", "doc_id").alias("shuffled"),
    ).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, most).withColumnRenamed("source", "name").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))
    )
    own = F.col("source").eqNullSafe(F.col("name")) & (F.pmod("shuffled", F.lit(SPREAD)) == F.col("part"))
    return running_total(rows.join(targets, own).drop("name", "part"), ["shuffled", "row"], ["turn"])


def mix(queue: DataFrame, most: int = 3) -> DataFrame:
    """The mix of documents in ``queue``: one row per taken copy, sorted by ``finish``.

    ``start`` is the number of the mix's words ahead of the copy. Documents without words
    are no part of the mix.
    """
    turns = F.explode(F.sequence(F.lit(0), F.lit(most - 1))).alias("copy")
    done = F.col("copy") * F.col("source_size") + F.col("before")
    copies = queue.where("size > 0").select("*", turns).where(done + F.col("size") / 2 <= F.col("target"))
    copies = copies.withColumn("finish", (done + F.col("size")) / F.col("target")).drop("before")
    return running_total(copies, ["finish", "shuffled", "row"], name="start").orderBy("finish", "shuffled", "row")


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document: its size, its source's size and target, the words that the mix takes, and where it first comes."""
    rows = queues(docs).checkpoint()
    taken = mix(rows).groupBy(F.col("row").alias("of")).agg(F.sum("size").alias("taken"), F.min("start").alias("first_start"))
    return rows.join(taken, F.col("row") == F.col("of"), "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "first_start",
    )
