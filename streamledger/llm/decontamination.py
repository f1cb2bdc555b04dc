"""Benchmark items found inside training documents: BM25 retrieval, then shingle overlap.

The items form an inverted index whose postings carry BM25 weights. Every passage of
every document is a query. Weights are divided by the least score that a passage holding
the item can have, so one threshold, 1, retrieves all of them; block-max WAND skips items
whose upper bounds stay below it. What is retrieved is then checked word by word: a passage holds
an item if it has enough of its shingles, or enough of its question's and of its answer's,
which other words may part.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamledger.llm.workers import share

WORD = re.compile(r"\w+")
SHINGLE_WORDS = 5
MIN_OVERLAP = 0.8
#: BM25's usual saturation and length normalisation.
K1, B = 1.2, 0.75
BLOCK = 16
#: Items per index; more items make more indexes, each a pass of its own over the passages.
ITEMS_AT_ONCE = 20_000


def shingles(words: list[str], size: int = SHINGLE_WORDS) -> list[tuple[str, ...]]:
    """Runs of ``size`` words; fewer words are one run, none give none."""
    return [tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """An item's words up to its last sentence, and those of its last sentence."""
    parts = [words for part in re.split(r"[.?!]\s+|\n", text.lower()) if (words := WORD.findall(part))]
    return [word for part in parts[:-1] for word in part], parts[-1] if parts else []


class ItemIndex:
    """BM25 postings of benchmark items, for block-max WAND."""

    def __init__(self, items: list[tuple[int, str]], min_overlap: float = MIN_OVERLAP):
        self.min_overlap = min_overlap
        split = [(item_id, *question_and_answer(text)) for item_id, text in items]
        self.items = [(item_id, q, a) for item_id, q, a in split if q or a]
        texts = [q + a for _, q, a in self.items]
        self.longest = max(map(len, texts), default=0)
        mean = sum(map(len, texts)) / max(1, len(texts))
        frequency = Counter(word for text in texts for word in set(text))
        postings: dict[str, list[tuple[int, float]]] = {word: [] for word in frequency}
        for at, text in enumerate(texts):
            weight = {
                word: math.log(1 + (len(texts) - frequency[word] + 0.5) / (frequency[word] + 0.5))
                * n * (K1 + 1) / (n + K1 * (1 - B + B * len(text) / mean))
                for word, n in Counter(text).items()
            }
            # A word that is missing spoils at least one shingle, so a passage with the least
            # overlap lacks at most this many of the item's words. Question and answer have
            # together no more shingles than the item, so this holds for both apart as well.
            count = len(shingles(text))
            missing = int((1 - min_overlap) * count + 1e-9)
            least = sum(sorted(weight.values())[: max(1, len(weight) - missing)]) * (1 - 1e-9)
            for word, score in weight.items():
                postings[word].append((at, score / least))
        self.vocabulary = {word: i for i, word in enumerate(postings, 1)}
        self.scores: list[dict[int, float]] = [{} for _ in texts]
        for word, found in postings.items():
            for at, weight in found:
                self.scores[at][self.vocabulary[word]] = weight
        self.ids = [[at for at, _ in found] for found in postings.values()]
        self.weights = [[weight for _, weight in found] for found in postings.values()]
        self.block_most = [[max(w[i : i + BLOCK]) for i in range(0, len(w), BLOCK)] for w in self.weights]
        self.most = np.array([0.0, *(max(w) for w in self.weights)])
        # Frequent words that give no item more than half of what it needs: all of them
        # together add at most ``slack``, so a passage needs the rest from rarer words.
        self.rarer, filler = self.most.copy(), np.zeros(len(texts))
        for i in sorted(range(len(self.ids)), key=lambda i: -len(self.ids[i])):
            added = filler[self.ids[i]] + self.weights[i]
            if added.max() <= 0.5:
                filler[self.ids[i]] = added
                self.rarer[i + 1] = 0.0
        self.slack = float(filler.max(initial=0.0))

    def retrieve(self, terms: list[int]) -> list[int]:
        """Every item whose score for the distinct ``terms`` reaches 1, in order.

        The rarer words' postings are walked for what the frequent ones cannot add; the
        few items that get so far are scored in full.
        """
        rarer = [t for t in terms if self.rarer[t]]
        frequent = [t for t in terms if not self.rarer[t]]
        scored = [
            (at, score + sum(self.scores[at].get(t, 0.0) for t in frequent))
            for at, score in self.walk(rarer, 1 - self.slack)
        ]
        return [at for at, score in scored if score >= 1 - 1e-9]

    def walk(self, terms: list[int], least: float) -> list[tuple[int, float]]:
        """Block-max WAND: the items that reach ``least`` by the given terms, with their scores."""
        lists = [[0, self.ids[t - 1], self.weights[t - 1], self.block_most[t - 1], float(self.most[t])] for t in terms]
        found = []
        while lists:
            lists.sort(key=lambda x: x[1][x[0]])
            bound, pivot = 0.0, None
            for i, x in enumerate(lists):
                bound += x[4]
                if bound >= least:
                    pivot = i
                    break
            if pivot is None:
                break
            item = lists[pivot][1][lists[pivot][0]]
            while pivot + 1 < len(lists) and lists[pivot + 1][1][lists[pivot + 1][0]] == item:
                pivot += 1
            ahead = lists[: pivot + 1]
            places = [bisect_left(x[1], item, x[0]) for x in ahead]
            blocks = [(x, at // BLOCK) for x, at in zip(ahead, places) if at < len(x[1])]
            if sum(x[3][block] for x, block in blocks) < least:
                # No item of these blocks can reach the threshold: go past the first to end.
                ends = [x[1][min(len(x[1]), (block + 1) * BLOCK) - 1] + 1 for x, block in blocks]
                if pivot + 1 < len(lists):
                    ends.append(lists[pivot + 1][1][lists[pivot + 1][0]])
                item = max(item + 1, min(ends))
            else:
                score = sum(x[2][at] for x, at in zip(ahead, places) if at < len(x[1]) and x[1][at] == item)
                if score >= least:
                    found.append((item, score))
                item += 1
            for x in ahead:
                x[0] = bisect_left(x[1], item, x[0])
            lists = [x for x in lists if x[0] < len(x[1])]
        return found

    def leaks(self, text: str) -> list[dict]:
        """Items that the text holds, each with its best passage."""
        words = WORD.findall(text.lower())
        terms = np.fromiter(map(self.vocabulary.get, words, repeat(0)), "int32", len(words))
        step = self.longest + SHINGLE_WORDS
        if not step or not terms.any():
            return []
        # Passages of two steps, one step apart, hold every place of an item whole.
        sums = np.add.reduceat(self.rarer[terms], np.arange(0, len(terms), step))
        best: dict[int, dict] = {}
        for i in np.flatnonzero(sums + np.append(sums[1:], 0) + self.slack >= 1).tolist():
            passage = terms[i * step : (i + 2) * step]
            distinct = np.unique(passage[passage > 0])
            if self.rarer[distinct].sum() + self.slack < 1:
                continue
            retrieved = self.retrieve(distinct.tolist())
            held = set(shingles(words[i * step : (i + 2) * step])) if retrieved else set()
            for at in retrieved:
                found = self.overlap(at, words[i * step : (i + 2) * step], held)
                if self.held(found) >= self.min_overlap and (at not in best or self.held(found) > self.held(best[at])):
                    best[at] = found | {"first_word": i * step}
        return [best[at] for at in sorted(best)]

    @staticmethod
    def held(found: dict) -> float:
        """How much of an item a passage holds: in one piece, or as question and answer apart."""
        return max(found["overlap"], min(found["question_overlap"], found["answer_overlap"]))

    def overlap(self, at: int, passage: list[str], held: set[tuple[str, ...]]) -> dict:
        """Shares of an item's shingles, of its question's and of its answer's that a passage holds."""
        item_id, question, answer = self.items[at]

        def share(words: list[str]) -> float:
            wanted = shingles(words)
            own = held if len(words) >= SHINGLE_WORDS else set(shingles(passage, max(1, len(words))))
            return sum(x in own for x in wanted) / len(wanted) if wanted else 1.0

        return {
            "item_id": item_id, "overlap": share(question + answer),
            "question_overlap": share(question), "answer_overlap": share(answer),
        }


def item_indexes(items: DataFrame, min_overlap: float = MIN_OVERLAP) -> list[ItemIndex]:
    """Indexes over all ``items(item_id, text)``, of bounded size each; null and empty texts match nothing.

    A benchmark is a test set that people wrote, far smaller than a corpus; its rows pass
    the driver one by one.
    """
    indexes, held = [], []
    for row in items.where("text is not null").select("item_id", "text").orderBy("item_id", "text").toLocalIterator():
        held.append((row.item_id, row.text))
        if len(held) == ITEMS_AT_ONCE:
            indexes.append(ItemIndex(held, min_overlap))
            held = []
    return [*indexes, ItemIndex(held, min_overlap)] if held or not indexes else indexes


def leaks(spark: SparkSession, text: Column, items: DataFrame) -> Column:
    """Column of the items that each whole text holds, as an array of structs; null texts hold none."""
    shared = [share(spark, index) for index in item_indexes(items)]

    @F.arrow_udf(
        "array<struct<item_id:long,overlap:double,question_overlap:double,answer_overlap:double,first_word:long>>"
    )
    def found(column: pa.Array) -> pa.Array:
        fields = [(x, pa.int64() if x in ("item_id", "first_word") else pa.float64()) for x in
                  ("item_id", "overlap", "question_overlap", "answer_overlap", "first_word")]
        rows = ([hit for index in shared for hit in index.value.leaks(x.as_py() or "")] for x in column)
        return pa.array(rows, pa.list_(pa.struct(fields)))

    return found(text)


def leaked_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it holds, with the overlaps that show it."""
    found = docs.select("doc_id", leaks(docs.sparkSession, F.col("text"), items).alias("hits"))
    return found.select("doc_id", F.explode("hits").alias("hit")).select("doc_id", "hit.*")


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    return docs.where(F.size(leaks(docs.sparkSession, F.col("text"), items)) == 0)
