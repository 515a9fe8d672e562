"""Toxicity scores for texts, also where words are disguised.

Words written with digits or signs for letters, spaced out or drawn out are read
as a noisy channel's output: every such stretch spans a lattice of letters, and
the path that a character model of the corpus finds likeliest replaces it. A
logistic regression over the beginnings of words then scores the restored text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from copurchase.llm.blocks import text_blocks, text_bytes

#: Letters that a sign can stand for; ``*`` hides a vowel.
DISGUISES = {"0": "o", "1": "il", "!": "i", "|": "il", "3": "e", "4": "a", "@": "a", "5": "s", "$": "s", "7": "t", "+": "t",
             "8": "b", "9": "g", "*": "aeiou"}
_LETTER, _SIGN = r"[^\W\d_]", "[013457+89!|@$*]"
#: Letters that stand alone in a row; words with signs before letters or at the end; words with a letter three times in a row.
DISGUISED = re.compile(
    rf"(?<!\w){_LETTER}(?:[ .*_-]{_LETTER}(?!\w)){{2,}}"
    rf"|(?<![\w*$]){_LETTER}*(?:{_SIGN}{{1,2}}{_LETTER}+)+(?:[$5]{{1,2}}(?![\w$]))?"
    rf"|(?<!\w){_LETTER}{{3,}}[$5]{{1,2}}(?![\w$])"
    rf"|(?<!\w){_LETTER}*?({_LETTER})\1\1{_LETTER}*")
#: Letters, signs for letters and separators as flags; what is not ASCII may be a letter.
_FLAGS = np.array([(chr(c).isalpha() or c == 128) + 2 * (chr(c) in _SIGN[1:-1]) + 4 * (chr(c) in " .*_-") + 8 * (chr(c) in "$5")
                   for c in range(129)], np.uint8)
#: Longer stretches seldom come again, so what they stand for is not remembered.
REMEMBERED = 48

#: Symbols of the character model: 0 between words, 1 to 26 for a to z, 27 to 30 for bytes of other letters.
SYMBOLS = 32
ORDER = 4
_SYMBOL = np.array([b - 96 if 97 <= b <= 122 else 27 + (b & 3) if 128 <= b < 192 else SYMBOLS if b >= 192 else 0 for b in range(256)], np.int32)

#: Bytes of a word's beginnings that are features, and their hashed bins.
PREFIXES = range(3, 9)
BINS = 1 << 20


def count_characters(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each character follows up to three others of its word, over all texts: ``code`` and ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS ** ORDER, np.int64)
        for block in text_blocks(batches):
            data, bounds = text_bytes(block.column("text"))
            symbols = _SYMBOL[data]
            symbols = np.insert(symbols, bounds[:-1], 0)  # texts end words
            symbols = symbols[symbols < SYMBOLS]
            code, before = symbols.copy(), symbols
            for k in range(1, ORDER):
                # What lies before the word's beginning does not count.
                before = np.where(before > 0, np.concatenate([[0], before[:-1]]), 0) if k > 1 else np.concatenate([[0], symbols[:-1]])
                code += before * SYMBOLS ** k
            total += np.bincount(code[code > 0], minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["code", "n"])

    texts = docs.select(F.lower(text_col).alias("text"))
    return texts.mapInArrow(count, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n"))


def character_model(counts: DataFrame) -> np.ndarray:
    """Log probabilities of each symbol after each three others; shorter contexts fill in for rare ones.

    The table has a fixed size, whatever the corpus.
    """
    rows = counts.toArrow()
    seen = np.zeros(SYMBOLS ** ORDER)
    seen[rows.column("code").to_numpy()] = rows.column("n").to_numpy()
    likely = np.full(SYMBOLS, 1 / SYMBOLS)
    for k in range(1, ORDER + 1):
        own = seen.reshape(-1, SYMBOLS ** k).sum(0).reshape(-1, SYMBOLS)
        shorter = np.tile(likely.reshape(-1, SYMBOLS), (len(own) // max(1, likely.size // SYMBOLS), 1))
        likely = (own + 4 * shorter) / (own.sum(1, keepdims=True) + 4)
    return np.log(likely).ravel().astype(np.float32)


def restorer(model: np.ndarray) -> Callable[[str], str]:
    """A function that writes out the disguised words of a lower-case text."""
    def codes(letters: str) -> list[int]:
        return [int(s) for s in _SYMBOL[list(letters.encode())] if s < SYMBOLS]

    def lattice(stretch: str) -> Iterator[list[str]]:
        """What each part of a stretch may stand for."""
        apart = len(stretch) > 4 and all(not c.isalnum() for c in stretch[1::2])
        for run in re.finditer(r"(.)\1*", stretch, re.DOTALL):
            sign, times = run.group(1), len(run.group())
            if apart and not sign.isalnum():
                yield ["", " "]
                continue
            letters = DISGUISES.get(sign, sign)
            yield [c * k for c in letters for k in ((times,) if times < 3 else (1, 2))]

    def decode(stretch: str) -> str:
        """The likeliest path, by the Viterbi algorithm; a state is the last three symbols, a path its last part and the path before."""
        best: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
        for options in [*lattice(stretch), [" "]]:
            after: dict[int, tuple[float, tuple | None]] = {}
            for state, (score, path) in best.items():
                for option in options:
                    now, total = state, score
                    for symbol in codes(option):
                        total += float(model[now * SYMBOLS + symbol])
                        now = (now * SYMBOLS + symbol) % SYMBOLS ** (ORDER - 1) if symbol else 0
                    if now not in after or total > after[now][0]:
                        after[now] = total, (option, path)
            best = after
        # The space at the end leaves one state, and is no part of the stretch.
        path, parts = best[0][1][1], []
        while path:
            parts.append(path[0])
            path = path[1]
        return "".join(reversed(parts))

    remembered = lru_cache(maxsize=1 << 16)(decode)
    return lambda text: DISGUISED.sub(lambda m: (remembered if len(m.group()) <= REMEMBERED else decode)(m.group()), text)


def word_beginnings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text and the bin of every beginning of every word; short words count with their end."""
    data, bounds = text_bytes(texts)
    inside = _SYMBOL[data] > 0
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = bounds[1:-1][bounds[1:-1] < len(data)]
    starts[edges] = inside[edges]
    ends = np.flatnonzero(~inside)
    first = np.flatnonzero(starts)
    stop = np.append(ends, len(data))[np.searchsorted(ends, first)]
    owner = np.searchsorted(bounds, first, side="right") - 1
    length = np.minimum(stop, bounds[owner + 1]) - first
    value, texts_of, bins = np.zeros(len(first), np.uint32), [], []
    for k in range(PREFIXES[-1]):
        left = length > k
        first, owner, length, value = first[left], owner[left], length[left], value[left]
        value = (value ^ data[first + k]) * np.uint32(0x9E3779B1)
        value ^= value >> np.uint32(15)
        whole = length == k + 1
        texts_of.append(owner[whole])
        bins.append(((value[whole] ^ np.uint32(0x5BD1E995)) * np.uint32(0x85EBCA6B)) >> np.uint32(12))
        if k + 1 in PREFIXES:
            texts_of.append(owner)
            bins.append((value * np.uint32(0x85EBCA6B)) >> np.uint32(12))
    return np.concatenate(texts_of), np.concatenate(bins).astype(np.int64)


@dataclass
class ToxicityModel:
    """The character model, and weights for chosen bins that a text has once or more, and twice or more."""

    characters: np.ndarray
    bins: np.ndarray
    weights: np.ndarray
    bias: float

    def scorer(self) -> Callable[[pa.Array], np.ndarray]:
        restore, place = restorer(self.characters), np.full(BINS, -1, np.int32)
        place[self.bins] = np.arange(len(self.bins))

        def score(texts: pa.Array) -> np.ndarray:
            owner, bins = word_beginnings(restored(texts, restore))
            at = place[bins]
            known = at >= 0
            times = np.bincount(owner[known] * len(self.bins) + at[known], minlength=len(texts) * len(self.bins)).reshape(len(texts), -1)
            return 1 / (1 + np.exp(-(np.hstack([times > 0, times > 1]) @ self.weights + self.bias)))
        return score


def may_be_disguised(texts: list[str]) -> np.ndarray:
    """Whether each text has signs beside letters, single letters apart or a letter three times, as all disguises do."""
    characters = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32)
    flags = _FLAGS[np.minimum(characters, 128)]
    letter, found = flags & 1 > 0, np.zeros(len(flags), bool)
    found[:-1] = (flags[:-1] & 2 > 0) & letter[1:] | letter[:-1] & (flags[1:] & 8 > 0)
    found[:-2] |= letter[:-2] & (characters[:-2] == characters[1:-1]) & (characters[1:-1] == characters[2:])
    alone = letter[1:-1] & ~letter[:-2] & ~letter[2:]
    apart = alone[:-2] & alone[2:] & (flags[2:-2] & 4 > 0)
    found[1:-5] |= apart[:-2] & apart[2:]
    ends = np.cumsum([len(t) + 1 for t in texts]) + 1
    return np.diff(np.searchsorted(np.flatnonzero(found), ends), prepend=0) > 0


def restored(texts: pa.Array, restore: Callable[[str], str]) -> pa.Array:
    texts = [t or "" for t in texts.to_pylist()]
    return pa.array([restore(t) if hidden else t for t, hidden in zip(texts, may_be_disguised(texts))], pa.string())


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        for at in range(0, block.num_rows, rows):
            yield block.slice(at, rows)


def training_rows(labels: DataFrame, per_class: int) -> tuple[DataFrame, dict[int, int]]:
    """``per_class`` ids of each label at most, drawn by a hash, and how many ids have each label."""
    known = labels.where("id IS NOT NULL AND toxic IS NOT NULL").groupBy("id").agg((F.max("toxic") > 0).cast("int").alias("toxic"))
    counts = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    draw = F.xxhash64("id")
    share = F.when(F.col("toxic") == 1, 1.2 * per_class / counts.get(1, 1)).otherwise(1.2 * per_class / counts.get(0, 1))
    few = known.where(F.abs(draw / 2.0 ** 63) <= share)
    place = F.row_number().over(Window.partitionBy("toxic").orderBy(draw, "id"))
    return few.withColumn("place", place).where(F.col("place") <= per_class).select("id", "toxic"), counts


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 per_class: int = 3000, features: int = 600, ridge: float = 0.3) -> ToxicityModel | None:
    """Learn from labelled documents (``labels`` has their ids and a label of 0 or 1).

    The character model counts all of ``docs``. The regression is fitted on
    ``per_class`` documents of each label at most, weighted up to their true
    numbers, over the ``features`` beginnings of words that tell the labels apart
    best. Null ids, labels and texts are left out; an id with several labels is
    toxic if one says so; of texts that share an id, one is used. Without
    documents of both labels the result is None.
    """
    characters = character_model(count_characters(docs, text_col))
    chosen, counts = training_rows(labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("toxic")), per_class)
    # At most twice per_class rows of two numbers.
    rows = (docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("text")).where("text IS NOT NULL")
            .join(F.broadcast(chosen), "id"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore = restorer(characters)
        for block in _slices(batches):
            owner, bins = word_beginnings(restored(block.column("text"), restore))
            both, times = np.unique(owner * BINS + bins, return_counts=True)
            found = ((both % BINS) * 2 + (times > 1)).astype(np.uint32)
            cuts = np.searchsorted(both, np.arange(block.num_rows + 1) * BINS)
            yield pa.RecordBatch.from_arrays([block.column("id"), block.column("toxic"), pa.array(
                [found[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())], ["id", "toxic", "found"])

    schema = T.StructType([*rows.select("id", "toxic").schema, T.StructField("found", T.BinaryType())])
    sample = rows.mapInArrow(describe, schema).groupBy("id", "toxic").agg(F.min("found").alias("found")).orderBy("id").toArrow()
    toxic = sample.column("toxic").to_numpy().astype(bool)
    if toxic.all() or not toxic.any():
        return None
    found = [np.frombuffer(b, np.uint32) for b in sample.column("found").to_pylist()]
    owner, codes = np.repeat(np.arange(len(found)), [len(f) for f in found]), np.concatenate(found).astype(np.int64)
    bins = _telling(codes, toxic[owner], toxic, features)
    place = np.full(BINS, -1)
    place[bins] = np.arange(len(bins))
    at = place[codes // 2]
    seen = np.zeros((len(found), 2 * len(bins)), np.float32)
    seen[owner[at >= 0], at[at >= 0]] = 1
    twice = (at >= 0) & (codes % 2 == 1)
    seen[owner[twice], at[twice] + len(bins)] = 1
    weight = np.where(toxic, counts[1] / toxic.sum(), counts[0] / (~toxic).sum())
    return ToxicityModel(characters, bins, *_regress(seen, toxic, weight / weight.mean(), ridge))


def _telling(codes: np.ndarray, of_toxic: np.ndarray, toxic: np.ndarray, count: int) -> np.ndarray:
    """The bins whose presence, once or twice, has the highest likelihood ratio between the labels."""
    best = np.zeros(BINS)
    for chosen in (codes >= 0, codes % 2 == 1):
        has = [np.bincount(codes[chosen & (of_toxic == label)] // 2, minlength=BINS).astype(float) for label in (False, True)]
        sizes, both = [(~toxic).sum(), toxic.sum()], has[0] + has[1]
        ratio = np.zeros(BINS)
        for own, size in zip(has, sizes):
            for seen, all_ in ((own, both), (size - own, len(toxic) - both)):
                with np.errstate(divide="ignore", invalid="ignore"):
                    ratio += np.nan_to_num(seen * np.log(seen * len(toxic) / (size * all_)), nan=0.0, posinf=0.0, neginf=0.0)
        best = np.maximum(best, ratio)
    order = np.lexsort((np.arange(BINS), -best))[:count]
    return np.sort(order[best[order] > 0])


def _regress(seen: np.ndarray, toxic: np.ndarray, weight: np.ndarray, ridge: float) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression, by Newton's method."""
    seen = np.hstack([seen, np.ones((len(seen), 1), np.float32)])
    beta, penalty = np.zeros(seen.shape[1]), np.append(np.full(seen.shape[1] - 1, ridge), 1e-3)
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(seen @ beta, -30, 30)))
        slope = seen.T @ (weight * (toxic - p)) - penalty * beta
        curve = seen.T @ (seen * (weight * np.maximum(p * (1 - p), 1e-6))[:, None].astype(np.float32)) + np.diag(penalty)
        step = np.linalg.solve(curve.astype(float), slope)
        beta += step
        if np.abs(step).max() < 1e-3:
            break
    return beta[:-1].astype(np.float32), float(beta[-1])


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text_col: str = "text") -> DataFrame:
    """Score each text from 0 to 1: the struct ``row`` with all input columns, and ``score``.

    Null and empty texts have no words, so they get the score of such a text.
    Equal texts score alike. Without a model every score is 0. An empty table
    gives no rows. Texts are read whole, a few megabytes at a time; a longer one
    alone.
    """
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), F.lower(F.col(text_col)).alias("text"))
    if model is None:
        return rows.select("row", F.lit(0.0).alias("score"))
    schema = T.StructType([rows.schema["row"], T.StructField("score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = model.scorer()
        for block in _slices(batches):
            yield pa.RecordBatch.from_arrays([block.column("row"), pa.array(of(block.column("text")).astype(np.float64))], schema.names)

    return rows.mapInArrow(score, schema)
