"""Bottom-k sketches of word shingles, as DataFrame functions.

A sketch is the ``k`` smallest hashes of a text's distinct shingles, in order. The sketch
of a text in parts is the sketch of the parts' sketches. Two sketches estimate how much
of their texts is shared, one alone the number of distinct shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SKETCH_SIZE = 128


def sketch(words: str, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Sketch of a column of word arrays; fewer words are one shingle, none give an empty sketch."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - shingle_words + 1, F.lit(1)))
    hashes = F.transform(starts, lambda start: F.xxhash64(F.slice(words, start, shingle_words)))
    none = F.array().cast("array<bigint>")
    return F.when(F.size(words) > 0, F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)).otherwise(none)


def merged(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Sketch of both sketches' texts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of both texts' distinct shingles that they have in common; 1 for two empty sketches."""
    both = merged(a, b, k)
    shared = F.size(F.array_intersect(F.array_intersect(a, b), both))
    return F.when(F.size(both) > 0, shared / F.size(both)).otherwise(1.0)


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    largest = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / largest)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of ``a``'s distinct shingles that ``b`` has; 1 for an empty ``a``."""
    shared = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) > 0, F.least(F.lit(1.0), shared / distinct_shingles(a, k))).otherwise(1.0)


def words(text: Column) -> Column:
    """A text's words between white space, A-Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.filter(F.split(F.translate(text, upper, upper.lower()), r"[\x09-\x0D ]+"), lambda word: word != "")


def with_next(rows: DataFrame, order: str, columns: list[str]) -> DataFrame:
    """``rows`` with ``next``: the columns of the row that follows in descending ``order``, the first one's for the last.

    Rows are dealt into ranges of ``order``, and each range gets a copy of the row that
    follows its last one. Null values of ``order`` come last; equal ones in any order.
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col(order).cast("long"), F.lit(-(1 << 63)))
    bounds = rows.agg(F.percentile_approx(key, [i / parts for i in range(1, parts)] or [0.5], 100 * parts)).first()[0] or []
    bounds = sorted(set(bounds))
    place = F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<bigint>"), lambda x: x <= F.col("_key"))) if bounds else F.lit(0)
    placed = rows.withColumn("_key", key).withColumn("_part", place)
    # The highest row of each range also closes the range above it; that of all rows closes the lowest.
    ends = placed.groupBy("_part").agg(F.max("_key").alias("top")).orderBy("_part").collect()
    above = {end["_part"]: ends[(i + 1) % len(ends)]["_part"] for i, end in enumerate(ends)}
    tops = [end["top"] for end in ends]
    closes = F.create_map(*(F.lit(x) for end in ends for x in (end["_part"], above[end["_part"]]))) if ends else F.lit(None)
    is_top = F.col("_key").isin(tops) if tops else F.lit(False)
    homes = F.when(is_top, F.array(
        F.struct(F.col("_part").alias("home"), F.lit(False).alias("copy")),
        F.struct(F.element_at(closes, F.col("_part")).alias("home"), F.lit(True).alias("copy")),
    )).otherwise(F.array(F.struct(F.col("_part").alias("home"), F.lit(False).alias("copy"))))
    dealt = placed.select("*", F.inline(homes)) if ends else placed.select("*", F.lit(0).alias("home"), F.lit(False).alias("copy"))
    follows = Window.partitionBy("home").orderBy("copy", F.desc("_key"))
    return dealt.withColumn("next", F.lead(F.struct(*columns)).over(follows)).where("not copy").drop(
        "_key", "_part", "home", "copy"
    )


def edit_report(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited form, and how alike they are.

    The edited form replaces the last third of a text's code points by the first as many of
    the next document's, in descending ``doc_id``; after the last comes the first. A null
    text counts as empty. Fingerprints are the sketches' hashes as hex digits.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("_words", words(F.col("text")))
    rows = rows.select("doc_id", "text", sketch("_words").alias("sketch"))
    n_chars = F.length("text").cast("long")
    moved = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - moved), F.substring(F.col("next.text"), F.lit(1), moved))
    found = with_next(rows, "doc_id", ["text", "sketch"]).select(
        "doc_id", n_chars.alias("n_chars"), "sketch", F.col("next.sketch").alias("next_sketch"), edited.alias("edited")
    )
    found = found.select("*", F.sha2("edited", 256).alias("edited_sha256"), words(F.col("edited")).alias("_words"))
    found = found.select("*", sketch("_words").alias("edited_sketch"))

    def digits(column: str) -> Column:
        return F.array_join(F.transform(column, lambda x: F.lower(F.lpad(F.hex(x), 16, "0"))), "")

    return found.select(
        "doc_id", "n_chars", "edited_sha256", digits("sketch").alias("fingerprint"),
        digits("edited_sketch").alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )
