r"""Each language's strongest phrases of two to four words, by best-first growth.

A phrase scores ``floor(2000000 * a / (l + r))`` at its weakest cut, where ``a``, ``l`` and
``r`` count the phrase and the parts before and after the cut. A phrase that begins with
``p`` occurs at most as often as ``p``, so its score is at most ``2000000 * f(p) / (f(first
word of p) + f(p))``. Growth starts at the pairs with the highest bounds. All phrases that
begin or end with an open one are counted, which settles every score above the lowest open
bound, and whether a longer phrase makes a shorter one redundant. Languages without enough
settled phrases open more.

Tasks count phrases of a slice of texts by number before they write any of them out. What is
open goes to them as a table of bits of fixed size; a phrase that shares a bit with an open
one is counted too, and changes nothing.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamledger.llm.tokenizer_files import slices
from streamledger.llm.workers import share

#: Ends of pieces, and what they and tabs become. The byte 255 is in no text.
STOPS, BREAK = b".,;:!?\n\x0b\x0c\r", b"\xff"
CLEAN = bytes.maketrans(STOPS + b"\t", BREAK * len(STOPS) + b" ")
SCALE = 2_000_000
SLOT_BITS = 26
#: Bits that one row of a bit table holds, as Spark's bitmap functions have it.
ROW_BITS = 32_768
#: Phrases opened first, as a multiple of those wanted, and how much further each turn goes.
FIRST_OPEN, WIDEN = 10, 8


def word_numbers(lang: str, words: Iterable[bytes]) -> np.ndarray:
    """A number for each word of a language."""
    seed = xxhash.xxh32_intdigest(lang.encode("utf-8", "surrogatepass"))
    return np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(seed)), "uint64")


def slots(numbers: Sequence[np.ndarray]) -> np.ndarray:
    """The bit of each phrase, given the numbers of its first words, its second words, and so on."""
    mixed = np.zeros(len(numbers[0]), "uint64")
    for x in numbers:
        mixed = (mixed ^ x) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return (mixed >> np.uint64(64 - SLOT_BITS)).astype("int64")


def bit_table(phrases: DataFrame) -> np.ndarray:
    """Packed bits of ``phrases(lang, phrase)``: at most 8 MB, however many there are."""

    @F.arrow_udf("long")
    def slot(langs: pa.Array, phrases: pa.Array) -> pa.Array:
        split = [(lang, text.encode("utf-8", "surrogatepass").split(b" ")) for lang, text in zip(langs.to_pylist(), phrases.to_pylist())]
        return pa.array([slots(word_numbers(lang, words)[:, None])[0] for lang, words in split], pa.int64())

    at = phrases.select(slot("lang", "phrase").alias("slot"))
    rows = at.groupBy(F.floor(F.col("slot") / ROW_BITS).alias("part")).agg(
        F.bitmap_construct_agg(F.col("slot") % ROW_BITS).alias("bits")
    ).collect()
    table = np.zeros((1 << SLOT_BITS) // 8, "u1")
    for row in rows:
        table[row.part * ROW_BITS // 8 :][: ROW_BITS // 8] = np.frombuffer(row.bits, "u1")
    return table


def marked(table: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which bits of a table are set."""
    return (table[at >> 3] >> (at & 7).astype("u1") & 1).astype(bool)


def count_phrases(
    texts: DataFrame, length: int, parts: np.ndarray | None = None, near: np.ndarray | None = None, own: np.ndarray | None = None
) -> DataFrame:
    """``lang, phrase, n`` of the phrases of ``length`` words in ``texts(lang, text)``.

    ``parts`` marks the words, or for longer phrases the pairs, that a phrase may consist of.
    With ``near``, its first or its last ``length - 1`` words must be marked there, with
    ``own`` the whole phrase. At length one a row without a phrase has the number of all words.
    """
    shared = share(texts.sparkSession, (parts, near, own))

    def places(ids: np.ndarray, number: np.ndarray) -> np.ndarray:
        """Where the phrases to count begin."""
        parts, near, own = shared.value
        at = np.flatnonzero(ids)
        for i in range(1, length):
            # Every text ends with a break, so no phrase runs over the end.
            at = at[ids[at + i] > 0]
        width = 1 if length == 2 else 2
        if parts is not None:
            good = np.zeros(len(ids), bool)
            run = np.arange(len(ids) - width + 1)
            good[run] = marked(parts, slots([number[ids[run + i]] for i in range(width)]))
            for i in range(length - width + 1):
                at = at[good[at + i]]
        if near is not None:
            numbers = [number[ids[at + i]] for i in range(length)]
            at = at[marked(near, slots(numbers[:-1])) | marked(near, slots(numbers[1:]))]
        if own is not None:
            at = at[marked(own, slots([number[ids[at + i]] for i in range(length)]))]
        return at

    def counted(lang: str, texts: list[str]) -> pa.RecordBatch:
        # A word that is new gets the next number.
        known: dict[bytes, int] = defaultdict(count(1).__next__)
        known[BREAK], number = 0, np.zeros(0, "uint64")
        found, total = [], 0
        for some in slices(texts):
            raw = BREAK.join([*(x.encode("utf-8", "surrogatepass") for x in some), b""])
            words = raw.lower().translate(CLEAN).replace(BREAK, b" \xff ").split()
            ids = np.fromiter(map(known.__getitem__, words), "int32", len(words))
            if length > 1:
                number = np.append(number, word_numbers(lang, islice(known, len(number), None)))
            total += np.count_nonzero(ids)
            at = places(ids, number)
            found.append(np.stack([ids[at + i] for i in range(length)]))
        ids = np.concatenate(found, axis=1)
        code, kinds = ids[0].astype("int64"), len(known)
        for x in ids[1:]:
            if kinds * len(known) >= 1 << 62:
                seen, code = np.unique(code, return_inverse=True)
                kinds = len(seen)
            code, kinds = code * len(known) + x, kinds * len(known)
        _, one, times = np.unique(code, return_index=True, return_counts=True)
        # The break has no name, and no phrase has it.
        names = pa.array([b"", *list(known)[1:]], pa.large_binary()).cast(pa.large_string())
        phrase = names.take(pa.array(ids[0][one]))
        for x in ids[1:]:
            phrase = pc.binary_join_element_wise(phrase, names.take(pa.array(x[one])), pa.scalar(" ", pa.large_string()))
        phrase = phrase.cast(pa.string())
        if length == 1:
            phrase, times = pa.concat_arrays([phrase, pa.nulls(1, pa.string())]), np.append(times, total)
        return pa.RecordBatch.from_arrays([pa.repeat(lang, len(phrase)), phrase, pa.array(times, pa.int64())], ["lang", "phrase", "n"])

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0)
            for lang in langs.unique().to_pylist():
                yield counted(lang, batch.column(1).filter(pc.equal(langs, lang)).to_pylist())

    found = texts.mapInArrow(tasks, "lang string, phrase string, n long")
    return found.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def score(a: Column, both: Column) -> Column:
    """``floor(SCALE * a / both)`` without rounding, however large the counts."""
    return F.call_function("div", F.lit(SCALE).cast("decimal(7,0)") * a.cast("decimal(19,0)"), both.cast("decimal(20,0)"))


def words_of(phrase: Column, first: Column, count: Column) -> Column:
    """``count`` words of a phrase, from word ``first`` (1-based) on."""
    return F.array_join(F.slice(F.split(phrase, " "), first, count), " ")


def bounds(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``phrases(lang, phrase, n)`` with ``bound``, the highest score of any phrase that begins so."""
    first = words.select(F.col("lang").alias("of"), F.col("phrase").alias("word"), F.col("n").alias("heads"))
    return phrases.join(first, (F.col("lang") == F.col("of")) & (F.substring_index("phrase", " ", 1) == F.col("word"))).select(
        "lang", "phrase", "n", score(F.col("n"), F.col("heads") + F.col("n")).alias("bound")
    )


def cuts(phrases: DataFrame, known: DataFrame) -> DataFrame:
    """Every cut of ``phrases(lang, phrase, a)``: ``k``, and ``l`` and ``r``, null where ``known`` lacks the part."""
    size = F.size(F.split("phrase", " "))
    each = phrases.select("*", size.alias("words"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    each = each.withColumn("left", words_of(F.col("phrase"), F.lit(1), F.col("k"))).withColumn(
        "right", words_of(F.col("phrase"), F.col("k") + 1, F.col("words") - F.col("k"))
    )
    for side, name in (("left", "l"), ("right", "r")):
        part = known.select(F.col("lang").alias("of"), F.col("phrase").alias("part"), F.col("n").alias(name))
        each = each.join(part, (F.col("lang") == F.col("of")) & (F.col(side) == F.col("part")), "left").drop("of", "part")
    return each


def survivors(phrases: DataFrame, known: DataFrame, share_of: int = 80) -> DataFrame:
    """Phrases without a longer one around them that occurs at least ``share_of`` percent as often.

    A phrase one word longer is enough to look at: it is at least as common as any around it.
    """
    longer = known.select("lang", "n", F.col("phrase").alias("whole"), F.size(F.split("phrase", " ")).alias("words")).where("words > 2")
    inner = F.explode(F.array(
        words_of(F.col("whole"), F.lit(1), F.col("words") - 1), words_of(F.col("whole"), F.lit(2), F.col("words") - 1)
    )).alias("inner")
    around = longer.select("lang", "n", inner).groupBy(F.col("lang").alias("of"), "inner").agg(F.max("n").alias("around"))
    found = phrases.join(around, (F.col("lang") == F.col("of")) & (F.col("phrase") == F.col("inner")), "left")
    return found.where(F.col("around").isNull() | (F.col("around") * 100 < F.col("a") * share_of)).drop("of", "inner", "around")


def floors(pairs: DataFrame, rank: int) -> DataFrame:
    """Per language, the bound of the pair at ``rank`` by bound, and zero where there are fewer.

    Bounds are whole numbers up to half of SCALE, so the window sees a histogram of fixed size.
    """
    levels = pairs.groupBy("lang", "bound").agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.partitionBy("lang").orderBy(F.desc("bound")))
    reached = levels.withColumn("upto", upto).groupBy(F.col("lang").alias("of")).agg(
        F.max(F.when(F.col("upto") >= rank, F.col("bound"))).alias("floor")
    )
    return reached.select("of", F.coalesce("floor", F.lit(0)).alias("floor"))


def scores(phrases: DataFrame, known: DataFrame) -> DataFrame:
    """``phrases(lang, phrase, a)`` with the ``score``, ``l`` and ``r`` of the weakest cut, the earliest of equals.

    Cuts with a part that ``known`` lacks are left out.
    """
    cut = F.struct(score(F.col("a"), F.col("l") + F.col("r")).alias("score"), "k", "l", "r")
    weakest = cuts(phrases, known).groupBy("lang", "phrase", "a").agg(F.min(F.when(F.col("l") + F.col("r") > 0, cut)).alias("cut"))
    return weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def strongest_phrases(docs: DataFrame, top: int = 2000, least: int = 30, first_open: int = FIRST_OPEN) -> DataFrame:
    """The ``top`` phrases of each language of ``docs(lang, text)`` by score, count and spelling.

    A-Z are lower-cased, phrases stay within punctuation and lines, and words between spaces
    and tabs count as they are. Phrases with fewer than ``least`` occurrences, and redundant
    ones, are left out. A null language is ``und``; a null text is empty. ``n`` is the number
    of words of the language. Growth starts with the best ``first_open * top`` pairs.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = count_phrases(texts, 1).where(F.col("phrase").isNull() | (F.col("n") >= least)).checkpoint()
    totals = words.where("phrase is null").select(F.col("lang").alias("of"), F.col("n").alias("total"))
    words = words.where("phrase is not null")
    enough = F.col("n") >= least
    pairs = bounds(count_phrases(texts, 2, bit_table(words)).where(enough), words).checkpoint()
    common, waiting, rank, done = bit_table(pairs), pairs, first_open * top, []
    while True:
        floor = floors(waiting, rank).checkpoint()

        def above(rows: DataFrame, by: str = "bound") -> DataFrame:
            return rows.join(floor, F.col("lang") == F.col("of")).where(F.col(by) >= F.col("floor")).drop("of", "floor")

        triples = bounds(count_phrases(texts, 3, common, bit_table(above(pairs))).where(enough), words).checkpoint()
        fours = bounds(count_phrases(texts, 4, common, bit_table(above(triples))).where(enough), words).checkpoint()
        grown = triples.unionByName(fours)
        known = words.unionByName(pairs.drop("bound")).unionByName(triples.drop("bound"))
        # Three words that end a phrase of four need not begin with an open pair: count those by themselves.
        promising = above(scores(above(fours).select("lang", "phrase", F.col("n").alias("a")), known), "score")
        parts = promising.select("lang", F.substring_index("phrase", " ", -3).alias("phrase")).distinct()
        missing = parts.join(triples, ["lang", "phrase"], "left_anti").checkpoint()
        if not missing.isEmpty():
            counts = count_phrases(texts, 3, own=bit_table(missing)).join(missing, ["lang", "phrase"], "left_semi")
            known = known.unionByName(counts.checkpoint())
        candidates = above(pairs.unionByName(grown)).select("lang", "phrase", F.col("n").alias("a"))
        kept = survivors(above(scores(candidates, known), "score"), grown).checkpoint()
        settled = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("found"))
        short = floor.join(settled, F.col("lang") == F.col("of"), "left").where(
            (F.col("floor") > 0) & (F.coalesce("found", F.lit(0)) < top)
        ).select("of").checkpoint()
        done.append(kept.join(short, F.col("lang") == F.col("of"), "left_anti"))
        if short.isEmpty():
            break
        waiting, rank = pairs.join(short, F.col("lang") == F.col("of"), "left_semi"), rank * WIDEN
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = functools.reduce(DataFrame.unionByName, done).withColumn("rank", place).where(F.col("rank") <= top)
    return best.join(totals, F.col("lang") == F.col("of")).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score"
    )
