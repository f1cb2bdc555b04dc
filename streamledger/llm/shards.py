"""Shards of near-equal bytes that keep equal texts together.

Groups of equal texts stand in one order, and each shard is a run of them. The largest
shard is as small as any such cut allows: a binary search finds the least capacity with
which filling shard after shard takes in every group. Within that capacity each shard ends
where it comes nearest to an even share of what is left. Groups larger than an even share
come first and get a shard each. The order sorts all others by a hash, then by size, so
that runs of equal sizes sum up the corpus for that search, and every shard still holds
texts of all lengths. All work on rows is DataFrame functions.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamledger.operators.batching import ordered_index

#: A cut before a group: its run, and the number of the run's groups before it.
Cut = tuple[int, int]


def fill(sizes: list[int], before: list[int], capacity: int, shards: int) -> list[Cut] | None:
    """Cuts between shards of at most ``capacity``, filled in order; None if they do not take in all groups.

    Run i has equal groups of ``sizes[i]`` bytes, with ``before[i]`` bytes ahead of it and
    ``before[-1]`` in all.
    """
    cuts, start = [], 0
    for _ in range(shards):
        end = start + capacity
        if end >= before[-1]:
            return cuts
        run = bisect_right(before, end) - 1
        groups = (end - before[run]) // sizes[run]
        start = before[run] + groups * sizes[run]
        cuts.append((run, groups))
    return None


def least_capacity(sizes: list[int], counts: list[int], shards: int) -> tuple[int, list[Cut]]:
    """The smallest capacity of ``shards`` contiguous shards over runs of equal groups, and its cuts."""
    before = [0, *accumulate(size * count for size, count in zip(sizes, counts))]
    low, high = max([0, *sizes, -(-before[-1] // shards)]), before[-1]
    while low < high:
        middle = (low + high) // 2
        if fill(sizes, before, middle, shards) is None:
            low = middle + 1
        else:
            high = middle
    return low, fill(sizes, before, low, shards) or []


def even_cuts(sizes: list[int], counts: list[int], shards: int) -> list[Cut]:
    """Cuts that keep to the least capacity and end each shard nearest to an even share of the rest."""
    before = [0, *accumulate(size * count for size, count in zip(sizes, counts))]
    capacity, _ = least_capacity(sizes, counts, shards)

    def group_end(position: int, up: bool = False) -> int:
        """The last end of a group up to a position, or the first from it on."""
        run = bisect_right(before, position) - 1
        if run == len(sizes):
            return before[-1]
        over = position - before[run]
        return before[run] + (-(-over // sizes[run]) if up else over // sizes[run]) * sizes[run]

    # least[k]: where the last k shards can start at the earliest.
    least = [before[-1]]
    for _ in range(shards - 1):
        least.append(group_end(max(0, least[-1] - capacity), up=True))
    cuts, start = [], 0
    for left in range(shards, 1, -1):
        if start == before[-1]:
            break
        even = start + (before[-1] - start) // left
        ends = group_end(even), group_end(max(even, start + 1), up=True)
        end = min((x for x in ends if x > start), key=lambda x: abs(x - even))
        start = max(least[left - 1], min(end, group_end(start + capacity)))
        if start < before[-1]:
            run = bisect_right(before, start) - 1
            cuts.append((run, (start - before[run]) // sizes[run]))
    return cuts


def least_lone_size(groups: Counter[int], shards: int) -> int | None:
    """Size from which groups fill a shard alone: an even share of all that are no larger. None if no group does."""
    rest, lone = sum(size * count for size, count in groups.items()), None
    for size in sorted(groups, reverse=True):
        for _ in range(groups[size]):
            if not shards or size * shards <= rest:
                return lone
            rest, shards, lone = rest - size, shards - 1, size
    return lone


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: size, checksum, shard from 0, and gapless slot in the shard.

    A text's size is its UTF-8 bytes plus one; null counts as empty. Equal texts share a
    shard, so a group of copies larger than an even share has a larger shard to itself, and
    the others share the rest evenly. With fewer groups than shards the last shards stay empty.

    The driver sees the number of groups of each size, never the groups: even over 100 TB
    texts have far fewer sizes than there are texts.
    """
    body = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select(
        "doc_id", (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32"),
        F.md5(body).alias("digest"),
    ).checkpoint()
    groups = rows.groupBy("digest").agg(F.sum("size").alias("bytes")).select(
        F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int").alias("stratum"), "bytes", F.col("digest").alias("text")
    ).checkpoint()
    runs = groups.groupBy("stratum", "bytes").agg(F.count(F.lit(1)).alias("n")).orderBy("stratum", F.desc("bytes"))
    found = {(run.stratum, run.bytes): run.n for run in runs.toLocalIterator()}
    alike: Counter[int] = Counter()
    for (_, size), n in found.items():
        alike[size] += n
    lone = least_lone_size(alike, shards)
    if lone is not None:
        groups = groups.withColumn("stratum", F.when(F.col("bytes") >= lone, -1).otherwise(F.col("stratum")))
        first_runs = {(-1, size): alike[size] for size in sorted(alike, reverse=True) if size >= lone}
        found = first_runs | {key: n for key, n in found.items() if key[1] < lone}
    keys, counts = list(found), list(found.values())
    cuts = even_cuts([size for _, size in keys], counts, shards)

    # A cut inside a run of equal sizes falls before the digest that has so many others ahead.
    inner = [keys[run] for run, groups_before in cuts if groups_before]
    firsts = {}
    if inner:
        cut_runs = groups.where(F.struct("stratum", "bytes").isin([F.struct(F.lit(s), F.lit(b).cast("long")) for s, b in inner]))
        ranked = ordered_index(cut_runs, ["stratum", "bytes"], ["text"], "rank")
        at = [F.struct(F.lit(keys[run][0]), F.lit(keys[run][1]).cast("long"), F.lit(n).cast("long")) for run, n in cuts if n]
        for row in ranked.where(F.struct("stratum", "bytes", "rank").isin(at)).collect():
            firsts[row.stratum, row.bytes, row.rank] = row.text
    shard = F.lit(0)
    for run, groups_before in cuts:
        stratum, size = keys[run]
        first = firsts[stratum, size, groups_before] if groups_before else ""
        beyond = (
            (F.col("stratum") > stratum) | ((F.col("stratum") == stratum) & (F.col("bytes") < size))
            | ((F.col("stratum") == stratum) & (F.col("bytes") == size) & (F.col("text") >= first))
        )
        shard = shard + beyond.cast("int")
    placed = rows.join(groups.select("text", shard.alias("shard")), F.col("digest") == F.col("text"))
    return ordered_index(placed.drop("text"), ["shard"], ["digest", "doc_id"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
