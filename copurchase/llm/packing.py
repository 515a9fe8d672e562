"""Packs tokenised documents into fixed-length training sequences of near-equal attention cost."""

from __future__ import annotations

import functools
import heapq
import json
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from copurchase.llm.blocks import text_blocks

CAPACITY = 2048
#: Cost of attending to one earlier token, as a share of a token's fixed cost (a hidden size of about 1,000).
ATTENTION_SHARE = 1 / 6144
#: Tokens that one task packs at a time.
BLOCK_TOKENS = 4_000_000
CACHED_WORDS = 250_000
#: Common characters after a word; tokenizers read them as parts of their own.
PUNCTUATION = (".", ",")


def _latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


class Cache(dict):
    """Looks up or makes values; a full cache starts anew, so its memory is bounded."""

    def __init__(self, make, size: int):
        super().__init__()
        self.make, self.size = make, size

    def __missing__(self, key):
        value = self.make(key)
        if len(self) >= self.size:
            self.clear()
        self[key] = value
        return value


class WordTokenizer:
    """Token ids (as little-endian 32-bit numbers) of texts, for tokenizers that drop white space.

    A text's ids are those of the words between its spaces in a row, and a
    word's are those of the parts that the tokenizer's pattern finds in it. So
    each distinct word and part is tokenised once.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        steps = [step["type"] for step in (spec.get("normalizer") or {}).get("normalizers", [])]
        cuts = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
        # Lower-casing tokenizers that keep only matches without white space can be read word by word.
        self.by_word = (steps == ["NFC", "Replace", "Lowercase"] and [cut["type"] for cut in cuts] == ["Split", "ByteLevel"]
                        and cuts[0]["behavior"] == "Removed" and cuts[0]["invert"])
        self.added = [token["content"] for token in spec["added_tokens"]]
        if self.by_word:
            self.pattern = regex.compile(cuts[0]["pattern"]["Regex"])
            shown = self.tokenizer.pre_tokenizer.pre_tokenize_str
            #: How the tokenizer's model writes the bytes of each character of Latin-1.
            self.written = {k: "".join(part for part, _ in shown(chr(k))) or chr(k) for k in range(256)}
            self.model = self.tokenizer.model
            self.words, self.ids = Cache(self._word, CACHED_WORDS), Cache(self._part, 2 * CACHED_WORDS)

    def _part(self, part: str) -> bytes:
        return array("I", [token.id for token in self.model.tokenize(part.translate(self.written))]).tobytes()

    def _word(self, word: str) -> bytes:
        if _latin(word) and not any(token in word for token in self.added):
            word = word.lower()
            if word.isalpha():
                return self.ids[word]
            if word[-1:] in PUNCTUATION and word[:-1].isalpha():
                return self.ids[word[:-1]] + self.ids[word[-1]]
            return b"".join(map(self.ids.__getitem__, self.pattern.findall(word)))
        return self._whole(word)

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        if not self.by_word:
            return self._whole(text)
        if _latin(text) and not any(token in text for token in self.added):
            text = text.lower()
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


@functools.lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer and cache for all tasks of a Python worker."""
    return WordTokenizer(path)


def assign(sizes: list[int], capacity: int, attention_share: float) -> list[tuple[int, int, int, int, int]]:
    """Place documents of ``sizes`` tokens; returns pieces (document, start, length, sequence, offset).

    Whole stretches of ``capacity`` tokens fill a sequence each. What is left
    of each document goes, longest first, to the sequence of lowest cost that
    has room; the few that fit nowhere are cut over the gaps. So all sequences
    but one are full.
    """
    pieces, rests, sequence = [], [], 0
    for document, size in enumerate(sizes):
        for start in range(0, size - capacity + 1, capacity):
            pieces.append((document, start, capacity, sequence, 0))
            sequence += 1
        if size % capacity:
            rests.append((size % capacity, document))
    rests.sort(key=lambda rest: (-rest[0], rest[1]))
    count = -(-sum(size for size, _ in rests) // capacity)
    free = [capacity] * count
    open_sequences = [(0.0, k) for k in range(count)]
    waiting: list[tuple[int, float, int]] = []  # too full for the piece at hand; the fullest last
    unplaced = []
    for size, document in rests:
        while waiting and -waiting[0][0] >= size:
            _, cost, k = heapq.heappop(waiting)
            heapq.heappush(open_sequences, (cost, k))
        while open_sequences and free[open_sequences[0][1]] < size:
            cost, k = heapq.heappop(open_sequences)
            heapq.heappush(waiting, (-free[k], cost, k))
        start = sizes[document] - size
        if not open_sequences:
            unplaced.append((document, start, size))
            continue
        cost, k = open_sequences[0]
        pieces.append((document, start, size, sequence + k, capacity - free[k]))
        free[k] -= size
        heapq.heapreplace(open_sequences, (cost + size + attention_share * size * size, k))
    k = 0
    for document, start, size in unplaced:
        while size:
            while not free[k]:
                k += 1
            part = min(size, free[k])
            pieces.append((document, start, part, sequence + k, capacity - free[k]))
            free[k] -= part
            start, size = start + part, size - part
    return pieces


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = CAPACITY, end_id: int = 1, attention_share: float = ATTENTION_SHARE,
                   block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Tokenise all documents and pack them into sequences of at most ``capacity`` tokens.

    A sequence's cost is its tokens plus ``attention_share`` times the sum of
    its pieces' squared lengths (pieces don't attend to each other). Each task
    packs blocks of up to ``block_tokens`` tokens by itself, so no tokens are
    shuffled and at most one sequence in a block is padded.

    Returns one row for each piece: ``doc_id``, ``start`` (the document's
    tokens before it), ``length``, ``doc_tokens``, ``sequence_id`` (unique, not
    gapless), ``offset`` in the sequence and ``tokens`` (little-endian 32-bit
    ids). Every document ends with ``end_id``. A null or empty text is that id
    alone; rows with a null or repeated id are packed like any other; an empty
    table gives no rows; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = T.StructType([T.StructField("doc_id", rows.schema["doc_id"].dataType),
                           *(T.StructField(name, T.LongType()) for name in ("start", "length", "doc_tokens", "sequence_id", "offset")),
                           T.StructField("tokens", T.BinaryType())])
    end = array("I", [end_id]).tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode = word_tokenizer(tokenizer_path).encode
        first = TaskContext.get().partitionId() << 33
        ids: list[pa.Array] = []
        tokens: list[bytes] = []
        held = 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal first
            pieces = assign([len(t) // 4 for t in tokens], capacity, attention_share)
            doc_ids = pa.concat_arrays(ids)
            for at in range(0, len(pieces), 2000):
                document, start, length, sequence, offset = np.array(pieces[at:at + 2000], np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.take(pa.array(document)), *map(pa.array, (
                        start, length, np.array([len(tokens[d]) // 4 for d in document], np.int64), sequence + first, offset)),
                     pa.array([tokens[d][4 * s:4 * (s + n)] for d, s, n in zip(document, start, length)], pa.binary())],
                    schema.names)
            first += max((piece[3] for piece in pieces), default=-1) + 1

        for block in text_blocks(batches):
            ids.append(block.column("doc_id"))
            for text in block.column("text").to_pylist():
                tokens.append((encode(text) if text else b"") + end)
                held += len(tokens[-1]) // 4
            if held >= block_tokens:
                yield from packed()
                ids, tokens, held = [], [], 0
        if tokens:
            yield from packed()

    return rows.mapInArrow(pack, schema)
