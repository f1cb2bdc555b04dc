"""SentencePiece encoding and decoding of whole texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamledger.llm.tokenizer_files import piece_processor, pieces, read_model, slices
from streamledger.llm.workers import share


def encode_pieces(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``pieces``: a struct of the text's ``ids``, closed by the end id, and the ``decoded`` ids.

    No piece of such a vocabulary crosses a whitespace marker, so each distinct marked
    word is segmented once per worker and its ids are joined back by position; a model
    with crossing pieces or a changing normaliser gets whole texts. A null text counts as
    empty and yields the end id alone. Ids equal the library's own for every text.
    A column named ``pieces`` is replaced.
    """
    model = share(docs.sparkSession, read_model(model_path))

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def encoded(column: pa.Array) -> pa.Array:
        table, processor = pieces(model.value), piece_processor(model.value)
        end = np.array([processor.eos_id()], table.dtype).tobytes()
        ids, decoded = [], []
        for texts in slices([x or "" for x in column.to_pylist()]):
            own = [x + end for x in table.ids(texts)]
            ids += own
            decoded += processor.decode([np.frombuffer(x, table.dtype).tolist() for x in own], num_threads=1)
        width = np.dtype(table.dtype).itemsize
        ends = np.cumsum([0, *(len(x) // width for x in ids)])
        values = np.frombuffer(b"".join(ids), table.dtype).astype("int32")
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))
        return pa.StructArray.from_arrays([lists, pa.array(decoded, pa.string())], ["ids", "decoded"])

    return docs.withColumn("pieces", encoded(F.col(text)))


def piece_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Per document: its number of ids and the digests of its ids, as text, and of its decoded text."""
    encoded = encode_pieces(docs.select("doc_id", "text"), model_path).select("doc_id", "pieces.*")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
