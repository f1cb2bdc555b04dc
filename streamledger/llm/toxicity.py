"""Toxic spans by a linear-chain conditional random field, and document scores from its marginals.

Only documents carry labels, so the training words are tagged first: in toxic documents,
words are toxic whose spelling (the word or how it begins) is far commoner in toxic than
in clean ones. The field learns from these tags and generalises over spelling and
neighbours; forward-backward marginals of all words of a text give its score and the
offsets of its toxic words.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from dataclasses import dataclass
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamledger.llm.tokenizer_files import slices
from streamledger.llm.workers import share

WORD = re.compile(r"[^\W\d_]+")
FEATURES = 1 << 18
#: Bound of the training sample per label: documents, and characters of all their texts.
SAMPLE_DOCUMENTS, SAMPLE_CHARS = 2500, 15_000_000
WORDS_KEPT = 500_000
EPOCHS = 40


def spelling(word: str) -> list[str]:
    """What the field sees of a lower-case word: itself and its beginnings of 3 to 7 letters."""
    return [f"={word}", *[word[:n] for n in range(3, min(8, len(word) + 1))]]


def hashes(word: str) -> list[int]:
    """A number for each spelling of a word; its lower bits are the word's features."""
    return [zlib.crc32(x.encode("utf-8", "surrogatepass")) for x in spelling(word)]


def marginals(toxic: np.ndarray, first: np.ndarray, start: np.ndarray, move: np.ndarray) -> np.ndarray:
    """Probability of tag 1 for each word of many chains laid end to end.

    ``toxic`` has the words' potentials for tag 1 (tag 0 has 1), ``first`` marks where a
    chain begins, ``start`` and ``move`` are potentials of first tags and of neighbours.
    The words are cut into equal lanes that advance side by side: first each lane's 2x2
    product, then the vectors that enter it from either side, then all words. A chain's
    start forgets what came before, so texts of any length share one pass.
    """
    n = len(toxic)
    steps = max(1, int(n**0.5))
    lanes = -(-n // steps)
    pad = lanes * steps - n

    def laid(x: np.ndarray, fill: float) -> np.ndarray:
        return np.append(x, np.full(pad, fill)).reshape(lanes, steps).T.copy()

    fresh = laid(first, 1.0).astype(bool)
    own = laid(toxic, 1.0)
    # step[i][j]: potential of going from tag i to tag j.
    step = [[np.where(fresh, start[j], move[i, j]) * (own if j else 1.0) for j in (0, 1)] for i in (0, 1)]
    product = [[np.full(lanes, float(i == j)) for j in (0, 1)] for i in (0, 1)]
    for t in range(steps):
        (a, b), (c, d) = product
        p, q, r, s = step[0][0][t], step[0][1][t], step[1][0][t], step[1][1][t]
        a, b, c, d = a * p + b * r, a * q + b * s, c * p + d * r, c * q + d * s
        scale = 1 / (a + b + c + d)
        product = [[a * scale, b * scale], [c * scale, d * scale]]
    (a, b), (c, d) = [[x.tolist() for x in row] for row in product]
    into, out = np.empty((2, lanes)), np.empty((2, lanes))
    x, y = 0.5, 0.5
    for i in range(lanes):
        into[:, i] = x, y
        x, y = x * a[i] + y * c[i], x * b[i] + y * d[i]
        x, y = x / (x + y), y / (x + y)
    x, y = 0.5, 0.5
    for i in reversed(range(lanes)):
        out[:, i] = x, y
        x, y = a[i] * x + b[i] * y, c[i] * x + d[i] * y
        x, y = x / (x + y), y / (x + y)
    ahead = np.empty((2, steps, lanes))
    x, y = into
    for t in range(steps):
        x, y = x * step[0][0][t] + y * step[1][0][t], x * step[0][1][t] + y * step[1][1][t]
        scale = 1 / (x + y)
        x, y = x * scale, y * scale
        ahead[:, t] = x, y
    tagged = np.empty((steps, lanes))
    x, y = out
    for t in reversed(range(steps)):
        clean, bad = ahead[0, t] * x, ahead[1, t] * y
        tagged[t] = bad / (clean + bad)
        x, y = step[0][0][t] * x + step[0][1][t] * y, step[1][0][t] * x + step[1][1][t] * y
        scale = 1 / (x + y)
        x, y = x * scale, y * scale
    return tagged.T.ravel()[:n]


@dataclass
class ToxicityModel:
    """Weights of the field, and of the logistic curve from a text's marginals to its score."""

    weights: np.ndarray
    start: np.ndarray
    move: np.ndarray
    curve: np.ndarray

    def __post_init__(self) -> None:
        self.seen: dict[str, float] = {}

    def potentials(self, words: list[str]) -> np.ndarray:
        """Potential of tag 1 for each lower-case word."""
        if len(self.seen) > WORDS_KEPT:
            self.seen.clear()
        new = list(set(words).difference(self.seen))
        if new:
            found = [hashes(word) for word in new]
            starts = np.cumsum([0, *(len(x) for x in found[:-1])])
            sums = np.add.reduceat(self.weights[np.fromiter(chain.from_iterable(found), "int64") & (FEATURES - 1)], starts)
            self.seen.update(zip(new, np.exp(np.clip(sums, -15, 15)).tolist()))
        return np.fromiter(map(self.seen.__getitem__, words), float, len(words))

    def tag(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Marginals of all words of all texts end to end, and each text's number of words."""
        words = [WORD.findall(text.lower()) for text in texts]
        counts = np.array([len(x) for x in words], int)
        total = int(counts.sum())
        if not total:
            return np.zeros(0), counts
        first = np.zeros(total)
        first[(np.cumsum(counts) - counts)[counts > 0]] = 1
        return marginals(self.potentials([w for x in words for w in x]), first, self.start, self.move), counts

    def score(self, texts: list[str]) -> tuple[np.ndarray, list[list[dict]]]:
        """Each text's score, and the offsets of words that are toxic rather than not."""
        p, counts = self.tag(texts)
        scores = 1 / (1 + np.exp(-summary(p, counts) @ self.curve))
        ends = np.cumsum(counts)
        spans: list[list[dict]] = [[] for _ in texts]
        for i in np.unique(np.searchsorted(ends, np.flatnonzero(p > 0.5), "right")).tolist():
            # Lower-casing can change a text's length, never its number of words here.
            own = p[ends[i] - counts[i] : ends[i]]
            places = list(WORD.finditer(texts[i]))
            if len(places) == len(own):
                spans[i] = [{"start": m.start(), "end": m.end()} for m, q in zip(places, own) if q > 0.5]
            else:
                places = list(WORD.finditer(texts[i].lower()))
                spans[i] = [{"start": m.start(), "end": m.end()} for m, q in zip(places, own) if q > 0.5]
        return scores, spans


def summary(p: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per text: one, log-odds of its most toxic word, and log of its expected number of toxic words."""
    out = np.tile([1.0, -8.0, 0.0], (len(counts), 1))
    full = counts > 0
    if full.any():
        at = (np.cumsum(counts) - counts)[full]
        most = np.clip(np.maximum.reduceat(p, at), 1e-9, 1 - 1e-9)
        out[full, 1] = np.clip(np.log(most / (1 - most)), -8, 8)
        out[full, 2] = np.log1p(np.add.reduceat(p, at))
    return out


def distinct_texts(rows: list[tuple[str, int]]) -> list[tuple[str, int]]:
    """Rows without near copies: those that share a smallest shingle hash with an earlier one."""
    kept, met = [], set()
    for text, label in rows:
        words = text.lower().split()
        runs = {" ".join(words[i : i + 4]).encode("utf-8", "surrogatepass") for i in range(max(1, len(words) - 3))}
        signs = {(salt, min(zlib.crc32(run, salt) for run in runs)) for salt in (1, 2, 3)}
        if not signs & met:
            kept.append((text, label))
        met |= signs
    return kept


@dataclass
class Sample:
    """Training texts as numbers: the words of each text, and the spellings of each word."""

    texts: list[np.ndarray]
    labels: np.ndarray
    spelled: np.ndarray
    starts: np.ndarray

    @classmethod
    def read(cls, rows: list[tuple[str, int]]) -> Sample:
        """Number the words in order of appearance, so that no text is held as words."""
        known: dict[str, int] = defaultdict(count().__next__)
        texts = [np.fromiter(map(known.__getitem__, WORD.findall(text.lower())), "int32") for text, _ in rows]
        sizes = np.fromiter((min(max(len(word), 2), 7) - 1 for word in known), "int64", len(known))
        spelled = np.fromiter(chain.from_iterable(map(hashes, known)), "int64", sizes.sum())
        return cls(texts, np.array([label for _, label in rows], int), spelled, np.cumsum(sizes) - sizes)

    def toxic_words(self) -> np.ndarray:
        """Which words have a spelling that is far commoner in toxic texts than in clean ones."""
        names, at = np.unique(self.spelled, return_inverse=True)
        ends = np.append(self.starts, len(at))
        found = np.zeros((2, len(names)))
        for words, label in zip(self.texts, self.labels):
            kinds = np.unique(words)
            size = ends[kinds + 1] - ends[kinds]
            inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            found[label, np.unique(at[np.repeat(ends[kinds], size) + inside])] += 1
        (b, a), (clean, toxic) = found, np.bincount(self.labels, minlength=2)
        ratio = np.log((a + 0.5) / (toxic + 1)) - np.log((b + 0.5) / (clean + 1))
        marked = (a >= 3) & (ratio - 1.5 * np.sqrt(1 / (a + 0.5) + 1 / (b + 0.5)) > 1)
        return np.logical_or.reduceat(marked[at], self.starts) if len(at) else np.zeros(0, bool)

    def fit(self, some: list[int], tags: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Weights, start and neighbour potentials of the field for the tagged words of some texts."""
        at = np.concatenate([self.texts[i] for i in some])
        gold = np.concatenate([tags[i] for i in some])
        first = np.concatenate([np.arange(len(tags[i])) == 0 for i in some]).astype(float)
        inner = first[1:] == 0
        pairs = (2 * gold[:-1] + gold[1:])[inner].astype(int)
        # Neighbour and start potentials by counting, the words' weights by gradient.
        move = np.bincount(pairs, minlength=4).reshape(2, 2) + 1.0
        move /= move.sum(axis=1, keepdims=True)
        start = np.bincount(gold[first == 1].astype(int), minlength=2) + 1.0
        start /= start.sum()
        column, size = self.spelled & (FEATURES - 1), np.diff(self.starts, append=len(self.spelled))
        weights, squares = np.zeros(FEATURES), np.full(FEATURES, 1e-8)
        for _ in range(EPOCHS):
            potential = np.exp(np.clip(np.add.reduceat(weights[column], self.starts), -15, 15))
            error = np.bincount(at, gold - marginals(potential[at], first, start, move), len(self.starts))
            slope = np.bincount(column, np.repeat(error, size), FEATURES) - 0.05 * weights
            squares += slope**2
            weights += 0.5 * slope / np.sqrt(squares)
        return weights, start, move

    def summaries(self, some: list[int], field: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        """What the curve sees of some texts when a field reads them."""
        weights, start, move = field
        counts = np.array([len(self.texts[i]) for i in some], int)
        if not counts.sum():
            return summary(np.zeros(0), counts)
        potential = np.exp(np.clip(np.add.reduceat(weights[self.spelled & (FEATURES - 1)], self.starts), -15, 15))
        first = np.zeros(counts.sum())
        first[(np.cumsum(counts) - counts)[counts > 0]] = 1
        return summary(marginals(potential[np.concatenate([self.texts[i] for i in some])], first, start, move), counts)


def train(rows: list[tuple[str, int]], totals: tuple[int, int]) -> ToxicityModel:
    """Fit the field and the curve on (text, label) rows, near copies left out.

    The texts of each label are dealt into two halves. A field is fitted to each half and
    reads the other one for the curve, so the curve sees no text that its field has learned
    from; the model's field is the mean of the two. ``totals`` has the numbers of clean and
    toxic documents that the rows are a sample of. The curve weighs both labels by them, so a
    score means the same however many rows of each label the sample took. With no rows of one
    of the labels every text scores the share of toxic documents, half a point moved to the
    middle.
    """
    constant = np.log((totals[1] + 0.01) / (totals[0] + 1.0))
    none = ToxicityModel(np.zeros(FEATURES), np.ones(2), np.ones((2, 2)), np.array([constant, 0.0, 0.0]))
    sample = Sample.read(distinct_texts(rows))
    labels = sample.labels
    if not labels.any() or labels.all():
        return none
    toxic = sample.toxic_words()
    tags = [(toxic[words] & bool(label)).astype(float) for words, label in zip(sample.texts, labels)]
    dealt = np.argsort(labels, kind="stable").tolist()
    halves = [dealt[::2], dealt[1::2]]
    # Toxic texts without a marked word say nothing about words.
    used = [[i for i in half if len(tags[i]) and (not labels[i] or tags[i].any())] for half in halves]
    if not all(used):
        return none
    fields = [sample.fit(some, tags) for some in used]
    found = np.concatenate([sample.summaries(half, field) for half, field in zip(halves, reversed(fields))])
    want = labels[[*halves[0], *halves[1]]]
    weight = (np.array(totals) / np.maximum(np.bincount(want, minlength=2), 1))[want]
    weight *= len(want) / weight.sum()
    curve = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(found @ curve, -30, 30)))
        bend = found.T @ (found * (weight * p * (1 - p))[:, None]) + 0.1 * np.eye(3)
        curve += np.linalg.solve(bend, found.T @ (weight * (want - p)) - 0.1 * curve)
    return ToxicityModel(*(sum(parts) / 2 for parts in zip(*fields)), curve)


def is_held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document's labels are kept for checking: one in ``folds``, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def train_on(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on a bounded sample of labelled documents that are not held out.

    The sample takes up to SAMPLE_DOCUMENTS ids of each label in the order of a hash, and
    of these every text, long or short, that still fits into SAMPLE_CHARS characters in all.
    Null labels and texts are left out.
    """
    known = labels.where(~is_held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).select(
        F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("label")
    )
    order = F.xxhash64("labelled", F.lit(7))
    picked = known.where("label = 1").orderBy(order).limit(SAMPLE_DOCUMENTS).unionByName(
        known.where("label = 0").orderBy(order).limit(SAMPLE_DOCUMENTS)
    )
    texts = docs.select("doc_id", "text").where(F.length("text") > 0)
    found = texts.join(F.broadcast(picked), F.col("doc_id") == F.col("labelled")).select(
        "doc_id", "text", "label", F.length("text").alias("chars"), order.alias("place"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()
    room, kept = [SAMPLE_CHARS, SAMPLE_CHARS], []
    for x in sorted(found.select("place", "chars", "label", "row").collect()):
        if x.chars <= room[x.label]:
            room[x.label] -= x.chars
            kept.append(x.row)
    rows = found.where(F.col("row").isin(kept)).select("doc_id", "text", "label").collect()
    totals = {row.label: row["count"] for row in known.groupBy("label").count().collect()}
    sample = [(row.text, row.label) for row in sorted(rows, key=lambda row: (row.doc_id, row.text))]
    return train(sample, (totals.get(0, 0), totals.get(1, 0)))


def toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> Column:
    """Column of each whole text's ``score`` and of the ``spans`` (code points) of its toxic words; null counts as empty."""
    shared = share(docs.sparkSession, model)

    @F.arrow_udf("struct<score:double,spans:array<struct<start:int,end:int>>>")
    def scored(column: pa.Array) -> pa.Array:
        scores, spans = [], []
        for texts in slices([x or "" for x in column.to_pylist()]):
            own, found = shared.value.score(texts)
            scores += own.tolist()
            spans += found
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(spans, span)], ["score", "spans"])

    return scored(F.col(text))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: whether its label was held out, its score, the decision, and its toxic spans."""
    found = docs.select("doc_id", toxicity(docs, train_on(docs, labels)).alias("found"))
    return found.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "found.score",
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.spans",
    )


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that score 0.5 or more."""
    return docs.where(toxicity(docs, train_on(docs, labels))["score"] < 0.5)
