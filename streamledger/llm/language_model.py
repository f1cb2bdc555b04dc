"""Log-probabilities of texts by a log-bilinear model, trained with noise-contrastive estimation.

The model predicts a word from the two before it. Its output symbols are the corpus's most
frequent words and classes of all others by their last letters; within a class a word has
its share of the class's counts. Two context words enter the score as a sum, so matrix
products over all symbol pairs give every normaliser once, and each token's normalised
log-probability is then a table lookup.

Word counts cover every training text. Every task trains on all training texts of its own
part, and the weights are averaged by tokens.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamledger.llm.toxicity import is_held_out
from streamledger.llm.workers import send_package, share

#: Stands for the end of a text; no word has white space.
END = b"\n"
SMOOTHING = 0.1
#: Words whose counts every task holds; others are joined.
COMMON_WORDS = 200_000
SYMBOL_WORDS, CLASSES = 600, 400
DIMENSIONS, NOISE, BATCH, RATE = 8, 32, 512, 0.1
TEXTS_AT_ONCE = 500


def tokens(text: str | None) -> list[bytes]:
    """A text's words, A-Z in lower case, between ASCII white space; then one end."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def ending(word: bytes) -> bytes:
    """What a rarer word is classed by."""
    return word.decode("utf-8", "replace")[-2:].encode("utf-8", "surrogatepass")


@dataclass
class Vocabulary:
    """Counts of the common words, and the symbol and class mass of every word."""

    words: list[bytes]
    counts: np.ndarray
    total: int
    distinct: int
    classes: list[bytes]
    masses: np.ndarray

    def __post_init__(self) -> None:
        self.own = min(SYMBOL_WORDS, len(self.words))
        self.symbols = self.own + len(self.classes) + 2  # other endings; before a text
        self.share = np.append(self.masses, 1.0)

    @functools.cached_property
    def places(self) -> dict[bytes, int]:
        """Place of each common word."""
        return {word: i for i, word in enumerate(self.words)}

    @functools.cached_property
    def class_of(self) -> dict[bytes, int]:
        """Symbol of each ending that has one."""
        return {name: self.own + i for i, name in enumerate(self.classes)}

    @functools.cached_property
    def symbol_of(self) -> np.ndarray:
        """Symbol of each common word."""
        return np.array([i if i < self.own else self.symbol(word) for i, word in enumerate(self.words)], "int32")

    def symbol(self, word: bytes) -> int:
        """Symbol of a word that has none of its own."""
        return self.class_of.get(ending(word), self.symbols - 2)

    def read(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Places (-1: not common) and symbols of all tokens end to end."""
        flat = [word for text in texts for word in text]
        places = np.fromiter(map(self.places.get, flat, repeat(-1)), "int32", len(flat))
        symbols = self.symbol_of[places] if len(self.words) else np.zeros(len(flat), "int32")
        rare = np.flatnonzero(places < 0)
        symbols[rare] = [self.symbol(flat[i]) for i in rare.tolist()]
        return places, symbols


def contexts(symbols: np.ndarray, lengths: list[int], before: int) -> tuple[np.ndarray, np.ndarray]:
    """The symbols one and two places before each token; ``before`` ahead of a text's first."""
    last = np.append(before, symbols[:-1])
    starts = np.cumsum([0, *lengths[:-1]])
    last[starts] = before
    second = np.append(before, last[:-1])
    second[starts] = before
    return last, second


@dataclass
class LogBilinear:
    """Context and target vectors of the symbols, a weight per context place, and biases."""

    context: np.ndarray
    target: np.ndarray
    place: np.ndarray
    bias: np.ndarray

    @classmethod
    def new(cls, symbols: int, noise: np.ndarray) -> LogBilinear:
        """Starting weights, the same for every task."""
        draw = np.random.default_rng(1)
        start = [
            draw.normal(0, 0.1, (symbols, DIMENSIONS)), draw.normal(0, 0.1, (symbols, DIMENSIONS)),
            np.ones((2, DIMENSIONS)), np.log(noise),
        ]
        return cls(*(x.astype("float32") for x in start))

    def arrays(self) -> list[np.ndarray]:
        """All weights."""
        return [self.context, self.target, self.place, self.bias]

    def learn(
        self, last: np.ndarray, second: np.ndarray, word: np.ndarray, drawn: np.ndarray, odds: np.ndarray, squares: list
    ) -> None:
        """One step: tell the words that came from words ``drawn`` by frequency, which the whole batch shares.

        ``odds`` has the log of how many of each symbol are expected among the drawn.
        """
        a, b = self.context[last], self.context[second]
        hidden = a * self.place[0] + b * self.place[1]
        own = self.target[word]
        true = 1 / (1 + np.exp(np.einsum("ij,ij->i", hidden, own) + self.bias[word] - odds[word]))
        false = -1 / (1 + np.exp(-(hidden @ self.target[drawn].T + self.bias[drawn] - odds[drawn])))
        back = true[:, None] * own + false @ self.target[drawn]
        # Only rows that the batch touches move; one that it touches twice moves by the sum.
        self.move(0, np.concatenate([last, second]), np.concatenate([back * self.place[0], back * self.place[1]]), squares)
        self.move(1, np.concatenate([word, drawn]), np.concatenate([true[:, None] * hidden, false.T @ hidden]), squares)
        self.move(2, np.arange(2), np.stack([np.einsum("ij,ij->j", back, a), np.einsum("ij,ij->j", back, b)]), squares)
        self.move(3, np.concatenate([word, drawn]), np.concatenate([true, false.sum(axis=0)]), squares)

    def move(self, which: int, rows: np.ndarray, slopes: np.ndarray, squares: list) -> None:
        """Add to rows of one array, by steps that shrink with what a row has moved before."""
        order = np.argsort(rows.astype("uint16"), kind="stable")
        starts = np.flatnonzero(np.append(True, np.diff(rows[order]) != 0))
        touched = rows[order[starts]]
        total = np.add.reduceat(slopes[order], starts)
        squares[which][touched] += total**2
        self.arrays()[which][touched] += RATE * total / np.sqrt(squares[which][touched])

    @functools.cached_property
    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores of each symbol after each last and second last one, and the log normaliser of each pair."""
        first = np.clip((self.context * self.place[0]) @ self.target.T, -30, 30) + self.bias
        second = np.clip((self.context * self.place[1]) @ self.target.T, -30, 30)
        return first, second, np.log(np.exp(first) @ np.exp(second).T)

    def log_probability(self, last: np.ndarray, second: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Normalised natural log-probability of each symbol in its context."""
        one, two, normaliser = self.tables
        return one[last, word] + two[second, word] - normaliser[last, second]


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (bytes) and ``n`` of every token of a table of texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[bytes] = Counter()
            for text in batch.column(0):
                counts.update(tokens(text.as_py()))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    return texts.mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def vocabulary(counts: DataFrame) -> Vocabulary:
    """The bounded part of the word counts that every task needs."""
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow()
    words, numbers = top["word"].to_pylist(), top["n"].to_numpy().astype("int64")
    own = [bytes(x) for x in words[:SYMBOL_WORDS]]
    text = F.decode(F.col("word"), "UTF-8")
    rest = counts.where(~F.col("word").isin([F.lit(x) for x in own])) if own else counts
    ends = rest.groupBy(F.substring(text, -2, 2).alias("ending")).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")
    )
    largest = ends.orderBy(F.desc("n"), "ending").limit(CLASSES).collect()
    seen, kinds = rest.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    mass = [x.n + SMOOTHING * (x.words + 1) for x in largest]
    other = seen - sum(x.n for x in largest) + SMOOTHING * (kinds - sum(x.words for x in largest) + 1)
    return Vocabulary(
        [bytes(x) for x in words], numbers, total, distinct, [x.ending.encode("utf-8", "surrogatepass") for x in largest],
        np.array([*mass, other]),
    )


def noise_of(known: Vocabulary) -> np.ndarray:
    """Share of each symbol among the training tokens; next to none for the mark before a text."""
    found = np.concatenate([known.counts[: known.own] + SMOOTHING, known.masses, [1e-6]])
    return found / found.sum()


def train(texts: DataFrame, known: Vocabulary) -> LogBilinear:
    """Weights trained on every text, each task on its own part, averaged by tokens."""
    spark = texts.sparkSession
    shared = share(spark, known)
    schema = "tokens long, weights binary"

    def packed(total: int, arrays: list[np.ndarray]) -> pa.RecordBatch:
        raw = np.concatenate([x.ravel() for x in arrays]).astype("<f4").tobytes()
        return pa.RecordBatch.from_arrays([pa.array([total], pa.int64()), pa.array([raw], pa.binary())], ["tokens", "weights"])

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, draw, seen = shared.value, np.random.default_rng(2), 0
        noise = noise_of(own)
        odds = np.log(NOISE * noise).astype("float32")
        model = LogBilinear.new(own.symbols, noise)
        squares = [np.full_like(x, 1.0) for x in model.arrays()]
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                words = [tokens(x) for x in batch.column(0)[start : start + TEXTS_AT_ONCE].to_pylist()]
                _, symbols = own.read(words)
                last, second = contexts(symbols, [len(x) for x in words], own.symbols - 1)
                order = draw.permutation(len(symbols))
                drawn = draw.choice(own.symbols, (-(-len(order) // BATCH), NOISE), p=noise)
                for some, others in zip(np.split(order, range(BATCH, len(order), BATCH)), drawn):
                    model.learn(last[some], second[some], symbols[some], others, odds, squares)
                seen += len(symbols)
        if seen:
            yield packed(seen, model.arrays())

    def averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, weights = 0, None
        for batch in batches:
            for n, raw in zip(batch.column(0).to_pylist(), batch.column(1)):
                one = np.frombuffer(raw.as_py(), "<f4").astype(float)
                weights = one if weights is None else weights + (one - weights) * (n / (total + n))
                total += n
        if total:
            yield packed(total, [weights])

    # Two levels, so that the driver gets a few sets of weights however many tasks there were.
    parts = texts.mapInArrow(trained, schema).repartition(8).mapInArrow(averaged, schema).collect()
    model = LogBilinear.new(known.symbols, noise_of(known))
    if parts:
        n = np.array([x.tokens for x in parts], float)
        mean = (n / n.sum()) @ np.array([np.frombuffer(x.weights, "<f4") for x in parts], float)
        cut = np.cumsum([x.size for x in model.arrays()])[:-1]
        model = LogBilinear(*(x.reshape(y.shape) for x, y in zip(np.split(mean, cut), model.arrays())))
    return model


def language_scores(docs: DataFrame, folds: int = 10) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: log10 probabilities of the whole text by word counts and by the model.

    One document in ``folds`` is held out from all learning. The text's end is a token; a
    null text counts as empty. ``n_known`` tokens occur in training texts, which have
    ``train_tokens`` tokens in all.
    """
    spark = docs.sparkSession
    held_out = is_held_out(F.col("doc_id"), folds)
    training = docs.where(~held_out).select("text")
    send_package(spark)
    counts = count_words(training).checkpoint()
    known = vocabulary(counts)
    model = train(training, known)
    shared = share(spark, (known, model))
    below = np.log10(known.total + SMOOTHING * (known.distinct + 1))

    @F.arrow_udf("struct<n_tokens:long,n_common:long,base:double,model:double,rare:array<binary>>")
    def scored(column: pa.Array) -> pa.Array:
        own, weights = shared.value
        logs = np.append(np.log10(own.counts + SMOOTHING), 0.0)
        out: list[list] = [[], [], [], [], []]
        for start in range(0, len(column), TEXTS_AT_ONCE):
            words = [tokens(x) for x in column[start : start + TEXTS_AT_ONCE].to_pylist()]
            lengths = [len(x) for x in words]
            places, symbols = own.read(words)
            last, second = contexts(symbols, lengths, own.symbols - 1)
            within = np.where(symbols < own.own, 0.0, logs[places] - np.log10(own.share[np.maximum(symbols - own.own, 0)]))
            at = np.cumsum([0, *lengths[:-1]])
            rare = np.flatnonzero(places < 0)
            flat = [word for text in words for word in text]
            spelled = [flat[i] for i in rare.tolist()]
            cuts = np.searchsorted(rare, [*at, len(flat)]).tolist()
            out[0] += lengths
            out[1] += np.add.reduceat((places >= 0).astype("int64"), at).tolist()
            out[2] += np.add.reduceat(logs[places], at).tolist()
            out[3] += np.add.reduceat(weights.log_probability(last, second, symbols) / np.log(10) + within, at).tolist()
            out[4] += [spelled[a:b] for a, b in zip(cuts, cuts[1:])]
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary())]
        return pa.StructArray.from_arrays([pa.array(x, kind) for x, kind in zip(out, kinds)], ["n_tokens", "n_common", "base", "model", "rare"])

    rows = docs.select("doc_id", held_out.alias("held_out"), scored("text").alias("found")).select(
        "doc_id", "held_out", "found.*"
    ).checkpoint().withColumn("row", F.monotonically_increasing_id())
    words = rows.select(F.col("row").alias("rare_row"), F.explode("rare").alias("rare_word"))
    joined = words.join(counts, F.col("rare_word") == F.col("word"), "left")
    rest = joined.groupBy("rare_row").agg(
        F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_log")
    )
    rare_log, rare_known = F.coalesce("rare_log", F.lit(0.0)), F.coalesce("rare_known", F.lit(0))
    return rows.join(rest, F.col("row") == F.col("rare_row"), "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_common") + rare_known).alias("n_known"),
        F.lit(known.total).cast("long").alias("train_tokens"),
        (F.col("base") + rare_log - F.col("n_tokens") * float(below)).alias("base_score"),
        (F.col("model") + rare_log).alias("score"),
    )
