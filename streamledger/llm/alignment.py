"""Which tokens of two tokenizers cover the same text, and how firmly the corpus links them.

A byte-level tokenizer (A) and a sentencepiece model (B) read the same text. Where a token
of each ends at the same byte, the text is cut; the tokens between two cuts are a group, and
every A token of a group is linked with every B token of it.

The libraries' own spans give the cuts that fall between characters. Several tokens of one
character have the same span, or none; the bytes that they decode to place their ends.

No token of either kind goes on over white space that follows a word, so a text's groups are
those of its marked words laid end to end. Each task keeps the groups of the words that it
has met.
"""

from __future__ import annotations

import functools
import gc
import re
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamledger.llm.tokenizer_files import piece_processor, read_model, slices, whole_text_tokenizer
from streamledger.llm.workers import share
from streamledger.session import run_dir

#: A marked word: a space or line end and all up to the next one that follows a word.
CHUNK = re.compile(r"[ \n]\s*\S*(?:[^\S \n]\s*\S*)*")
BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")
MARKER = "▁"
CHUNKS_KEPT, CHUNKS_AT_ONCE = 300_000, 8_000
#: Rows of a batch whose texts are held as Python strings at once.
ROWS_AT_ONCE = 512
#: Links whose counts every task holds; others are joined.
COMMON_LINKS = 500_000
A_BITS = 32


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes in order for the
    characters from 256 on.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in own]
    return {**{chr(byte): byte for byte in own}, **{chr(256 + i): byte for i, byte in enumerate(others)}}


@contextmanager
def uncollected() -> Iterator[None]:
    """No garbage collection: ids and spans are many small objects, none in a cycle, that it would walk again and again."""
    running = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if running:
            gc.enable()


def token_ends(start: np.ndarray, stop: np.ndarray, sizes: np.ndarray, byte_at: np.ndarray) -> np.ndarray:
    """The byte offset where each of a row of tokens ends.

    A span (``start`` to ``stop``, in characters) that ends where the next one begins ends
    between two characters, whose offset ``byte_at`` has. Any other token covers part of a
    character and ends as many bytes after the one before it as it decodes to (``sizes``).
    """
    whole = (start < stop) & (stop <= np.append(start[1:], len(byte_at)))
    last = np.maximum.accumulate(np.where(whole, np.arange(len(start)), -1))
    total = np.cumsum(sizes)
    return total + np.where(last >= 0, byte_at[stop[last]] - total[last], 0)


def lay_out(ids: list[list[int]], spans: list[list[tuple[int, int]]], at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Tokens of many words end to end: ids, number per word, and spans moved by each word's place ``at``."""
    counts = np.fromiter(map(len, ids), "int64", len(ids))
    flat = np.fromiter(chain.from_iterable(ids), "int64", counts.sum())
    ends = np.fromiter(chain.from_iterable(chain.from_iterable(spans)), "int64", 2 * len(flat)).reshape(-1, 2)
    return flat, counts, *(ends + np.repeat(at, counts)[:, None]).T


class Aligner:
    """Groups of all marked words met so far."""

    def __init__(self, byte_model: bytes, piece_model: bytes, kept: int = CHUNKS_KEPT):
        self.tokenizer = whole_text_tokenizer(byte_model)
        self.tokenizer.encode_special_tokens = True
        self.processor = piece_processor(piece_model)
        alphabet = byte_alphabet()
        # Added tokens may hold characters that are none of the alphabet; texts never yield them.
        vocabulary = self.tokenizer.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(alphabet.get(x, 0) for x in token)
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        self.b_bytes = [
            bytes([int(found[1], 16)]) if (found := BYTE_PIECE.fullmatch(piece)) else piece.replace(MARKER, " ").encode()
            for piece in pieces
        ]
        self.lengths = [np.array([len(x) for x in names]) for names in (self.a_bytes, self.b_bytes)]
        #: Ids as text, before another id of the same kind and at the end of their part of a group.
        self.names = [
            f"{i}{mark}" for size, marks in ((len(self.a_bytes), ",|"), (len(pieces), ",;")) for i in range(size) for mark in marks
        ]
        self.space = self.processor.piece_to_id(MARKER)
        self.whole = any(MARKER in piece.lstrip(MARKER) or "\n" in piece for piece in pieces)
        self.kept = kept
        self.clear()

    def clear(self) -> None:
        """Forget all words."""
        self.place: dict[str, int] = {}
        self.texts: list[str] = []
        #: Tokens of A and B, groups, links, and one for a word whose tokens do not spell it.
        self.sizes = np.zeros((0, 5), "int32")
        self.links = np.zeros(0, "int64")
        self.starts = np.zeros(1, "int64")

    def learn(self, chunks: list[str]) -> None:
        """Align words that are new: all of them or none end in white space."""
        # The library reads a word without its leading space, which its first piece stands for.
        b = self.processor.encode([x[1:] if x[0] == " " else x for x in chunks], return_type="offset_mapping", num_threads=1)
        b_ids, b_spans = [x["ids"] for x in b], [x["offsets"] for x in b]
        spaced = np.array([x[0] == " " for x in chunks])
        for i in np.flatnonzero(~spaced).tolist():
            b_ids[i], b_spans[i] = b_ids[i][1:], b_spans[i][1:]
        for i, word in enumerate(chunks):
            if word == " ":
                b_ids[i], b_spans[i] = [self.space], [(0, 0)]
        lengths = np.fromiter(map(len, chunks), "int64", len(chunks))
        at = np.cumsum(lengths) - lengths
        raw = "".join(chunks).encode("utf-8", "surrogatepass")
        byte_at = np.append(np.flatnonzero(np.frombuffer(raw, "u1") & 0xC0 != 0x80), len(raw))
        if self.whole or chunks[0][-1].isspace():
            a = self.tokenizer.encode_batch(chunks, add_special_tokens=False)
            a_flat, a_counts, *a_spans = lay_out([x.ids for x in a], [x.offsets for x in a], at)
        else:
            # Laid end to end they are a text of these words, which the library reads faster than each alone.
            a = self.tokenizer.encode("".join(chunks), add_special_tokens=False)
            a_flat, _, *a_spans = lay_out([a.ids], [a.offsets], at[:1])
            upto = np.searchsorted(np.cumsum(self.lengths[0][a_flat]), byte_at[at + lengths], side="right")
            a_counts = np.diff(upto, prepend=0)
        b_flat, b_counts, *b_spans = lay_out(b_ids, b_spans, at + spaced)
        b_spans[0][(np.cumsum(b_counts) - b_counts)[b_counts > 0]] = at[b_counts > 0]
        if any(b"".join(map(names.__getitem__, ids.tolist())) != raw for ids, names in ((a_flat, self.a_bytes), (b_flat, self.b_bytes))):
            self.set_apart(chunks, [x.ids for x in self.tokenizer.encode_batch(chunks, add_special_tokens=False)], b_ids)
            return
        ends = [token_ends(*spans, size[ids], byte_at) for ids, spans, size in zip((a_flat, b_flat), (a_spans, b_spans), self.lengths)]
        _, *cuts = np.intersect1d(*ends, assume_unique=True, return_indices=True)
        a_size, b_size = (np.diff(cut, prepend=-1) for cut in cuts)
        # Each group's A tokens, then its B tokens, in one row; the last of either has a mark of its own.
        group = np.arange(len(a_size))
        a_at = np.arange(len(a_flat)) + np.repeat(np.cumsum(b_size) - b_size, a_size)
        b_at = np.arange(len(b_flat)) + np.repeat(np.cumsum(a_size), b_size)
        row = np.empty(len(a_flat) + len(b_flat), "int64")
        row[a_at], row[b_at] = 2 * a_flat, 2 * (b_flat + len(self.a_bytes))
        row[a_at[cuts[0]]] += 1
        row[b_at[cuts[1]]] += 1
        written = list(map(self.names.__getitem__, row.tolist()))
        stops = np.cumsum(a_counts + b_counts).tolist()
        # Links of a group: every A token with every B token.
        per_group = a_size * b_size
        owner = np.repeat(group, per_group)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(per_group) - per_group, per_group)
        first = (cut + 1 - size for cut, size in zip(cuts, (a_size, b_size)))
        left, right = (x[owner] for x in first)
        links = (a_flat[left + inside // b_size[owner]] << A_BITS) + b_flat[right + inside % b_size[owner]]
        # Every word ends with a cut, so its groups are those up to the one of its last token.
        upto = np.searchsorted(cuts[0], np.cumsum(a_counts) - 1) + 1
        sums = [np.diff(np.append(0, np.cumsum(x))[upto], prepend=0) for x in (np.ones_like(group), per_group)]
        self.add(
            chunks, ["".join(written[i:j]) for i, j in zip([0, *stops], stops)],
            np.stack([a_counts, b_counts, *sums, np.zeros_like(a_counts)], axis=1), links,
        )

    def set_apart(self, chunks: list[str], a: list[list[int]], b: list[list[int]]) -> None:
        """Mark the words that either kind of token does not spell, and align the others."""
        spelled = [
            b"".join(map(self.a_bytes.__getitem__, x)) == b"".join(map(self.b_bytes.__getitem__, y)) == word.encode("utf-8", "surrogatepass")
            for word, x, y in zip(chunks, a, b)
        ]
        odd = [word for word, good in zip(chunks, spelled) if not good]
        self.add(odd, [""] * len(odd), np.tile([0, 0, 0, 0, 1], (len(odd), 1)), self.links[:0])
        if len(odd) < len(chunks):
            self.learn([word for word, good in zip(chunks, spelled) if good])

    def add(self, chunks: list[str], texts: list[str], sizes: np.ndarray, links: np.ndarray) -> None:
        """Keep the groups of new words."""
        self.place.update(zip(chunks, range(len(self.texts), len(self.texts) + len(chunks))))
        self.texts += texts
        self.starts = np.append(self.starts, len(self.links) + np.cumsum(sizes[:, 3]))
        self.sizes, self.links = np.concatenate([self.sizes, sizes.astype("int32")]), np.concatenate([self.links, links])

    def read(self, texts: list[str]) -> list[tuple]:
        """Per text: tokens of A and B, groups, the groups as text, and its links with how often each occurs."""
        if len(self.texts) > self.kept:
            self.clear()
        marked = [f" {text}" if text else "" for text in texts]
        chunks = [[x] if x and self.whole else CHUNK.findall(x) for x in marked]
        flat = [x for own in chunks for x in own]
        new = set(flat).difference(self.place)
        loose = {x for x in new if x[-1].isspace()}
        for words in (list(new - loose), list(loose)):
            for i in range(0, len(words), CHUNKS_AT_ONCE):
                with uncollected():
                    self.learn(words[i : i + CHUNKS_AT_ONCE])
        places = np.fromiter(map(self.place.__getitem__, flat), "int64", len(flat))
        out, at = [], 0
        for own in chunks:
            some = places[at : at + len(own)]
            at += len(own)
            a, b, groups, _, odd = self.sizes[some].sum(axis=0).tolist()
            if odd or not len(some):
                out.append((0, 0, 0, "", self.links[:0], self.links[:0]))
                continue
            kinds, times = np.unique(some, return_counts=True)
            size = self.sizes[kinds, 3]
            inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            links, where = np.unique(self.links[np.repeat(self.starts[kinds], size) + inside], return_inverse=True)
            times = np.bincount(where, np.repeat(times, size), len(links)).astype("int64")
            out.append((a, b, groups, "".join(map(self.texts.__getitem__, some.tolist()))[:-1], links, times))
        return out


@functools.lru_cache(maxsize=1)
def aligner(byte_model: bytes, piece_model: bytes) -> Aligner:
    """The task's own aligner of two model files."""
    return Aligner(byte_model, piece_model)


def lists(values: list[np.ndarray]) -> pa.ListArray:
    """Arrays of numbers as one column of lists."""
    ends = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, "int64"), *values])))


def aligned_tokens(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``doc_id``, the groups of its whole text's tokens, and its links.

    ``groups`` has the ids as ``a1,a2|b1;a3|b2,b3``. ``links`` has each linked pair of ids
    once (A's above the lower 32 bits, B's in them) and ``times`` how often it occurs.
    Both read a space ahead of the text, and special strings are plain text to them. Null
    and empty texts have no tokens, nor have texts that either tokenizer alters.
    """
    shared = share(docs.sparkSession, (read_model(byte_path), read_model(piece_path)))
    names = ["doc_id", "n_a", "n_b", "n_groups", "groups", "links", "times"]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = aligner(*shared.value)
        for batch in (whole.slice(i, ROWS_AT_ONCE) for whole in batches for i in range(0, whole.num_rows, ROWS_AT_ONCE)):
            at = 0
            for texts in slices([x or "" for x in batch.column(1).to_pylist()]):
                a, b, groups, written, links, times = zip(*table.read(texts))
                numbers = [pa.array(x, pa.int64()) for x in (a, b, groups)]
                own = batch.column(0).slice(at, len(texts))
                yield pa.RecordBatch.from_arrays([own, *numbers, pa.array(written, pa.string()), lists(links), lists(times)], names)
                at += len(texts)

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        aligned, f"doc_id {kind}, n_a long, n_b long, n_groups long, groups string, links array<long>, times array<long>"
    )


def link_counts(rows: DataFrame) -> DataFrame:
    """``link``, the number ``n`` of rows that hold it, and whether none of its A id's links has more."""
    counts = rows.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("a", F.shiftright("link", A_BITS)).checkpoint()
    most = counts.groupBy(F.col("a").alias("own")).agg(F.max("n").alias("most"))
    return counts.join(most, F.col("a") == F.col("own")).select("link", "n", (F.col("n") == F.col("most")).alias("best"))


def alignment_report(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: its tokens, groups and links, and how common its links are.

    ``n_best`` links join an A token to a B token that no other outdoes in the corpus;
    ``count_sum`` adds up in how many documents each link occurs. The commonest links are
    looked up in every task, which also keeps hot links out of the join for the others.
    """
    spark = docs.sparkSession
    folder = f"{run_dir(spark, 'token-links')}/rows"
    found = aligned_tokens(docs, byte_path, piece_path)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    found.withColumn("groups_sha256", digest).drop("groups").withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    counts = link_counts(rows).checkpoint()
    common = counts.orderBy(F.desc("n"), "link").limit(COMMON_LINKS).toArrow().sort_by("link")
    shared = share(spark, tuple(common[name].to_numpy() for name in ("link", "n", "best")))
    names = ["n_best", "count_sum", "rare", "rare_times"]

    @F.arrow_udf("struct<n_best:long,count_sum:long,rare:array<long>,rare_times:array<long>>")
    def looked_up(links: pa.Array, times: pa.Array) -> pa.Array:
        known, n, best = shared.value
        own, often = (x.flatten().to_numpy(zero_copy_only=False) for x in (links, times))
        cuts = np.cumsum([0, *links.value_lengths().to_pylist()])
        at = np.minimum(np.searchsorted(known, own), max(len(known) - 1, 0))
        hit = known[at] == own if len(known) else np.zeros(len(own), bool)
        per_link = [np.where(hit, x[at] * often, 0) if len(known) else np.zeros(len(own), "int64") for x in (best, n)]
        sums = [np.diff(np.append(0, np.cumsum(x))[cuts]) for x in per_link]
        rare = [[x[a:b][~hit[a:b]] for a, b in zip(cuts, cuts[1:])] for x in (own, often)]
        return pa.StructArray.from_arrays([*(pa.array(x, pa.int64()) for x in sums), *map(lists, rare)], names)

    rows = rows.withColumn("found", looked_up("links", "times")).select(
        "doc_id", "row", "n_a", "n_b", "n_groups", "groups_sha256",
        F.aggregate("times", F.lit(0).cast("long"), lambda total, x: total + x).alias("n_links"), "found.*",
    ).checkpoint()
    rare = rows.select(F.col("row").alias("of"), F.explode(F.arrays_zip("rare", "rare_times")).alias("x")).select("of", "x.*")
    rest = rare.join(counts, F.col("rare") == F.col("link")).groupBy("of").agg(
        F.sum(F.when(F.col("best"), F.col("rare_times")).otherwise(0)).alias("more_best"),
        F.sum(F.col("n") * F.col("rare_times")).alias("more_count"),
    )
    return rows.join(rest, F.col("row") == F.col("of"), "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_count", F.lit(0))).alias("count_sum"), "groups_sha256",
    )
