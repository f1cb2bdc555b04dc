"""Near copies by SimHash: fingerprints of word shingles, linked at a few differing bits."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamledger.llm.components import components
from streamledger.llm.workers import send_package

SEED = 42
BITS = 64


def simhash(text: str | None, shingle_words: int = 4) -> int:
    """A text's fingerprint as a signed 64-bit number.

    A-Z are lower-cased and words are runs without ASCII white space. Bit i is set if it
    is set in over half of the XXH64 values of the text's shingles, repeats included; a
    text of fewer words is one shingle, one without words (or null) gives zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [at - 1 for at in accumulate(len(word) + 1 for word in words)]
    starts = [0, *(end + 1 for end in ends)]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle_words - 1 :] or ends[-1:])]
    bits = np.unpackbits(np.array(hashes, "<u8").view("u1").reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype="int64") > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Column of the texts' fingerprints."""

    @F.arrow_udf("long")
    def hashed(column: pa.Array) -> pa.Array:
        return pa.array((simhash(x.as_py(), shingle_words) for x in column), pa.int64())

    return hashed(text)


def near_fingerprints(prints: DataFrame, max_bits: int = 4, segments: int = 3) -> DataFrame:
    """Pairs ``a < b`` of distinct values of ``prints(fingerprint)`` at ``max_bits`` or fewer differing bits.

    Each value is cut into ``segments`` runs of bits and stored under each. Two values
    within ``max_bits`` agree in some run up to a small number of flipped bits, so every
    value looks up the small Hamming balls around its own runs, and what it finds is
    checked over all bits. More segments mean fewer lookups but fuller table entries:
    their keys should have about as many bits as the number of values.
    """
    width = [BITS // segments + (i < BITS % segments) for i in range(segments)]
    shift = [sum(width[:i]) for i in range(segments)]
    radius, extra = divmod(max_bits, segments)

    def run(i: int) -> Column:
        return F.shiftrightunsigned("fingerprint", shift[i]).bitwiseAND(F.lit((1 << width[i]) - 1))

    def key(i: int, flipped: int = 0) -> Column:
        return run(i).bitwiseXOR(F.lit(flipped)) + F.lit(i << 56)

    def ball(bits: int, size: int) -> list[int]:
        masks = {0}
        for _ in range(size):
            masks |= {mask ^ (1 << bit) for mask in masks for bit in range(bits)}
        return sorted(masks)

    # Were each of the first extra + 1 runs to differ in over radius bits and each other run
    # in radius or more, the values would differ in over max_bits.
    reach = [radius if i <= extra else radius - 1 for i in range(segments)]
    lookups = [key(i, mask) for i in range(segments) if reach[i] >= 0 for mask in ball(width[i], reach[i])]
    values = prints.select("fingerprint").where("fingerprint is not null").distinct()
    table = values.select(F.col("fingerprint").alias("b"), F.explode(F.array(*(key(i) for i in range(segments)))).alias("key"))
    wanted = values.select(F.col("fingerprint").alias("a"), F.explode(F.array(*lookups)).alias("wanted"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return wanted.join(table, (F.col("wanted") == F.col("key")) & (F.col("a") < F.col("b")) & close).select("a", "b").distinct()


def near_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, carry: Sequence[Column] = ()) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``fingerprint``, ``component_id``, ``component`` and columns to ``carry``.

    ``component_id`` is the smallest ``doc_id`` among all documents that can be reached
    over links of ``max_bits`` or fewer differing bits, the document itself included.
    Copies share a fingerprint and are never paired. Ids that are null do not count, so a
    group of such rows alone has a null ``component_id``; its ``component`` still tells it
    from other groups.
    """
    send_package(docs.sparkSession)
    rows = docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint"), *carry).checkpoint()
    smallest = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    linked = components(near_fingerprints(smallest, max_bits))
    roots = smallest.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("own"), "doc_id", F.coalesce("component", "fingerprint").alias("component")
    )
    lowest = roots.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = roots.join(lowest, "component").select("own", "component_id", "component")
    return rows.join(found, F.col("fingerprint") == F.col("own")).drop("own")


def near_group_report(docs: DataFrame) -> DataFrame:
    """The groups with fingerprints as 16 lowercase hex digits."""
    hexadecimal = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return near_groups(docs).select("doc_id", hexadecimal.alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row for each group of near copies: the smallest ``doc_id``, then text digest.

    Rows are told apart by id and text together, so different texts under one id are all
    considered, and rows without an id too; those come last in their group. Of rows that
    repeat both id and text one stays.
    """
    digest = F.sha1(F.coalesce("text", F.lit("")).cast("binary"))
    groups = near_groups(docs, shingle_words, max_bits, [digest.alias("digest")])
    first = groups.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "digest")).alias("first"))
    kept = first.select(F.col("first.doc_id").alias("kept_id"), F.col("first.digest").alias("kept_digest"))
    # A name that no column has.
    name = f"_{max(docs.columns, key=len)}"
    marked = docs.withColumn(name, digest)
    same = marked["doc_id"].eqNullSafe(kept["kept_id"]) & (marked[name] == kept["kept_digest"])
    return marked.join(kept, same, "left_semi").dropDuplicates(["doc_id", name]).drop(name)
