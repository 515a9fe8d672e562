"""SentencePiece encoding that keeps each piece's place in the source text, and decoding."""

from __future__ import annotations

import functools
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from copurchase.llm.blocks import list_array, text_blocks

CACHED_SEGMENTS = 200_000
SPACE = "▁"  # stands for a space in pieces
SEGMENT = re.compile(" *[^ ]+| +")


class PieceEncoder:
    """Ids of the pieces of texts, and how many bytes of the source each covers.

    Normalising replaces the longest prefix that the model's character map
    knows, again and again, and tells for every normalised byte where its
    source begins; a piece spans from there to where the next one begins.

    Where a model has no such map and no piece that continues over the start of
    a space, a text is cut before its spaces, and each distinct segment is
    encoded once. Segments are kept without their first space, which the
    model's own prefix restores.
    """

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(k) for k in range(self.model.get_piece_size())]
        plain = "a  b\tcﬁ①̀ "  # a character map would change some of these
        self.apart = (not any(SPACE in name.lstrip(SPACE) for name in names) and SPACE in names
                      and self.model.normalize(plain) == SPACE + plain.replace(" ", SPACE)
                      and any(map(self.model.is_byte, range(len(names)))))
        #: Bytes of each piece, normalised and, without a character map, in the source.
        self.sizes = np.array([1 if self.model.is_byte(k) else len(name.encode()) for k, name in enumerate(names)])
        self.widths = np.array([1 if self.model.is_byte(k) else len(name.replace(SPACE, " ").encode())
                                for k, name in enumerate(names)])
        self.known = {"": array("i", [names.index(SPACE)]).tobytes()} if self.apart else {}

    def aligned(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids and ends of the pieces of a text that is normalised and encoded whole."""
        source = text.encode()
        normal, begins = self.model.normalize(source, with_offsets=True)
        ids = np.array(self.model.encode(text), np.int32)
        sizes = self.sizes[ids]
        if self.model.unk_id() in ids:
            names = self.model.encode(text, out_type=str)
            sizes = np.array([len(name.encode()) if k == self.model.unk_id() else size for k, name, size in zip(ids, names, sizes)])
        begins = np.array([*begins[:len(normal)], len(source)])
        return ids, begins[np.minimum(np.cumsum(sizes), len(normal))]

    def segments(self, text: str) -> list[str] | None:
        """The text cut before its spaces, or None if it has to be encoded whole."""
        if not self.apart or SPACE in text:
            return None
        if text[:1] == " " or text[-1:] == " " or "  " in text:
            return [part[1:] for part in SEGMENT.findall(" " + text)]  # the prefix stands before the text's own space
        return text.split(" ") if text else []

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of each text's pieces, and where each piece ends in the text's bytes."""
        cut = [self.segments(text) for text in texts]
        if len(self.known) > CACHED_SEGMENTS:
            self.known = {"": self.known[""]}
        new = list(set().union(*filter(None, cut)).difference(self.known))
        for at in range(0, len(new), 10_000):
            part = new[at:at + 10_000]
            self.known.update(zip(part, (array("i", ids).tobytes() for ids in self.model.encode(part, num_threads=1))))
        for text, segments in zip(texts, cut):
            if segments is None:
                yield self.aligned(text)
            else:
                ids = np.frombuffer(b"".join(map(self.known.__getitem__, segments)), np.int32)
                yield ids, np.cumsum(self.widths[ids]) - 1  # the prefix is no part of the text


@functools.lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """One model and cache for all tasks of a Python worker."""
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts, with an end id, and tell which source bytes each piece covers.

    Returns ``doc_id``, ``ids`` and ``piece_ends``: piece k covers the UTF-8
    bytes from ``piece_ends[k - 1]`` (0 for the first) to ``piece_ends[k]`` of
    the text. The end id covers none. A null or empty text is the end id
    alone; rows with null or repeated ids are encoded like any other; an empty
    table gives no rows; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    numbers = T.ArrayType(T.IntegerType())
    schema = T.StructType([T.StructField("doc_id", rows.schema["doc_id"].dataType),
                           T.StructField("ids", numbers), T.StructField("piece_ends", numbers)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = piece_encoder(model_path)
        end = np.array([known.model.eos_id()], np.int32)
        for block in text_blocks(batches):
            ids, ends = [], []
            for text_ids, text_ends in known.encode([text or "" for text in block.column("text").to_pylist()]):
                ids += text_ids, end
                ends += text_ends, text_ends[-1:] if len(text_ends) else [0]
            lengths = [len(text_ids) + 1 for text_ids in ids[::2]]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), list_array(np.concatenate(ids), lengths),
                 list_array(np.concatenate(ends).astype(np.int32), lengths)], schema.names)

    return rows.mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Turn ids back into text: ``doc_id``, ``ids`` and ``decoded``. Null ids decode to an empty text."""
    rows = encoded.select(F.col(id_col).alias("doc_id"), F.col(ids_col).alias("ids"))
    schema = T.StructType([*rows.schema.fields, T.StructField("decoded", T.StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_encoder(model_path).model
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [model.decode(ids) if ids else "" for ids in map(pa.ListScalar.as_py, part.column("ids"))]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], schema.names)

    return rows.mapInArrow(decode, schema)
