"""Public tokenizer files, applied by their own libraries to whole texts inside Spark tasks.

Most of a corpus repeats a limited set of space-separated chunks. Where no token can
cross the start of a chunk, a table in each Python worker keeps the ids of every chunk
it has met, so that the library segments a chunk once and a text's ids are the joined
entries. Texts to which that does not apply go to the library whole. The result is
always what the library gives for the whole text.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np

CHUNKS_KEPT = 800_000
TEXTS_AT_ONCE = 256
CHARS_AT_ONCE = 2_000_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_model(path: str) -> bytes:
    """A tokenizer file's content, read where the job starts and sent to its tasks."""
    with open(path, "rb") as file:
        return file.read()


def slices(texts: list[str]) -> Iterator[list[str]]:
    """Runs of texts of bounded total length; a longer text stands alone."""
    start = length = 0
    for i, text in enumerate(texts):
        if i > start and (i - start >= TEXTS_AT_ONCE or length + len(text) > CHARS_AT_ONCE):
            yield texts[start:i]
            start, length = i, 0
        length += len(text)
    if start < len(texts):
        yield texts[start:]


class ChunkTable:
    """Ids of chunks met so far, as little-endian bytes of the narrowest type that holds the ``vocabulary``.

    A chunk begins with a space, which is not part of its key, or with a line end.
    ``encode`` gives the ids of chunks, ``encode_text`` those of whole texts, and ``plain``
    says whether a text may be cut. The table starts anew when it holds ``kept`` chunks.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[bytes]],
        encode_text: Callable[[list[str]], Iterable[bytes]],
        plain: Callable[[str], bool],
        vocabulary: int,
        kept: int = CHUNKS_KEPT,
    ):
        self.encode, self.encode_text, self.plain, self.kept = encode, encode_text, plain, kept
        self.vocabulary, self.dtype = vocabulary, id_type(vocabulary)
        self.table: dict[str, bytes] = {}

    def ids(self, texts: list[str]) -> list[bytes]:
        """The ids of each whole text."""
        return [ids for part in slices(texts) for ids in self._ids(part)]

    def _ids(self, texts: list[str]) -> list[bytes]:
        if len(self.table) > self.kept:
            self.table.clear()
        chunks = [text.replace("\n", " \n").split(" ") if self.plain(text) else [text] for text in texts]
        heads = self.encode_text([parts.pop(0) for parts in chunks])
        new = list(set().union(*chunks).difference(self.table))
        if new:
            self.table.update(zip(new, self.encode(new)))
        find = self.table.__getitem__
        return [head + b"".join(map(find, parts)) for head, parts in zip(heads, chunks)]


def whole_text_tokenizer(model: bytes):
    """The ``tokenizers`` object of a file's content, without truncation or padding.

    A task has one core, so the library starts no threads of its own unless the environment asks for them.
    """
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(model.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@functools.lru_cache(maxsize=2)
def byte_level(model: bytes) -> ChunkTable:
    """Table for a ``tokenizers`` file; special strings in texts count as the library's default has it."""
    tokenizer = whole_text_tokenizer(model)
    spec = json.loads(model)
    dtype = id_type(tokenizer.get_vocab_size())
    before = spec.get("pre_tokenizer") or {}
    cuts_at_spaces = (
        before.get("type") == "ByteLevel" and before.get("use_regex") and not before.get("add_prefix_space")
        and not spec.get("normalizer") and spec["model"]["type"] == "BPE"
    )
    special = [token["content"] for token in spec.get("added_tokens", ())]
    space_before_space = re.compile(r"[ \n](?!\S)")
    opens = np.zeros(tokenizer.get_vocab_size(), bool)
    opens[[i for piece, i in tokenizer.get_vocab().items() if piece[0] in "ĠĊ"]] = True

    def encode_text(texts: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype).tobytes() for x in found]

    def encode(chunks: list[str]) -> list[bytes]:
        """All in one text: only the first token of a chunk starts with a space or line end."""
        if not chunks:
            return []
        joined = "".join(x if x[0] == "\n" else f" {x}" for x in chunks)
        ids = np.array(tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, dtype)
        at = np.append(np.flatnonzero(opens[ids]), len(ids)) * ids.itemsize
        raw = ids.tobytes()
        return [raw[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist())]

    def plain(text: str) -> bool:
        return bool(cuts_at_spaces) and not space_before_space.search(text) and not any(x in text for x in special)

    return ChunkTable(encode, encode_text, plain, tokenizer.get_vocab_size())


@functools.lru_cache(maxsize=2)
def pieces(model: bytes) -> ChunkTable:
    """Table for a ``sentencepiece`` file, where no piece crosses a whitespace marker."""
    processor = piece_processor(model)
    dtype = id_type(processor.get_piece_size())
    marker = "▁"
    vocabulary = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    crossing = any(marker in piece.lstrip(marker) or "\n" in piece for piece in vocabulary)
    space_before_space = re.compile(r"[ \n](?![^ \n])")
    # A normaliser could change texts across spaces; one that changes nothing keeps this probe.
    probe = " ﬁ 　 a"
    unchanged = processor.decode(processor.encode(probe)) == probe

    def encode_text(texts: list[str]) -> list[bytes]:
        return [np.array(ids, dtype).tobytes() for ids in processor.encode(texts, num_threads=1)]

    def plain(text: str) -> bool:
        return unchanged and not crossing and not space_before_space.search(text) and text[:1] not in (" ", "\n") and marker not in text

    def encode(chunks: list[str]) -> list[bytes]:
        """The library puts a marker before each text: the chunk's space, or one too many before a line end."""
        width = np.dtype(dtype).itemsize
        return [ids[width:] if x[0] == "\n" else ids for x, ids in zip(chunks, encode_text(chunks))]

    return ChunkTable(encode, encode_text, plain, processor.get_piece_size())


@functools.lru_cache(maxsize=2)
def piece_processor(model: bytes):
    """The sentencepiece processor of a model file's content."""
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


def id_type(vocabulary: int) -> str:
    """The narrowest unsigned type that holds every id."""
    return "<u2" if vocabulary <= 1 << 16 else "<u4"
