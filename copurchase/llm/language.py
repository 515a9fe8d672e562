"""Language identification by a string kernel over the n-grams that a text contains."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from copurchase.llm.blocks import text_blocks, text_bytes

#: Byte n-gram lengths, each with its own range of hashed bins.
ORDERS = (2, 3, 4)
BINS = 1 << 12
WIDTH = BINS * len(ORDERS)
UNDETERMINED = "und"

#: Bytes that are no letters read as one space, so that n-grams show word starts and ends.
_LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)


def presence(texts: pa.Array) -> np.ndarray:
    """One row for each text, with a 1 in the bin of each n-gram that it contains."""
    data, bounds = text_bytes(texts)
    data = _LETTERS[data].astype(np.uint32)
    found = np.zeros((len(texts), WIDTH), np.float32)
    row = np.repeat(np.arange(len(texts), dtype=np.int64) * WIDTH, np.diff(bounds))
    code = data.copy()
    for k, order in enumerate(ORDERS):
        for shift in range(1 if k == 0 else ORDERS[k - 1], order):
            code[:-shift] |= data[shift:] << np.uint32(8 * shift)
        bins = ((code * np.uint32(2654435761)) >> np.uint32(20)).astype(np.int64)
        for back in range(1, order):  # n-grams that would run into the next text
            bins[np.maximum(bounds[1:][np.diff(bounds) >= back] - back, 0)] = 0
        found.reshape(-1)[row + k * BINS + bins] = 1
        found[:, k * BINS] = 0
    return found


def kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Shared n-grams of each pair of rows, over the geometric mean of how many each has."""
    norms = np.sqrt(np.outer(np.maximum(left.sum(1), 1), np.maximum(right.sum(1), 1)))
    return (left @ right.T) / norms


@dataclass
class LanguageModel:
    """Landmark texts (as packed bits) and each language's weights over them."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, found: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
        return kernel(found, landmarks) @ self.weights


def training_texts(rows: DataFrame, per_language: int) -> DataFrame | None:
    """About ``per_language`` different rows of each language: ``lang``, ``draw`` and ``text``.

    Rows are drawn by a hash of ``doc_id`` and ``text``, so null and repeated
    ids are drawn like others; copies count once. None if there is no row.
    """
    drawn = rows.withColumn("draw", F.xxhash64("doc_id", "text"))
    counts = {r["lang"]: r["n"] for r in drawn.groupBy("lang").agg(F.approx_count_distinct("draw", 0.02).alias("n")).collect()}
    if not counts:
        return None
    # A fifth more than needed, for the estimate and chance; fit_languages keeps the first.
    share = F.element_at(F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, 1.2 * per_language / n)]), F.col("lang"))
    return drawn.where(F.col("draw") / F.lit(2.0 ** 64) + 0.5 <= share).select("lang", "draw", "text").dropDuplicates(["lang", "draw"])


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  per_language: int = 600, landmarks_per_language: int = 50, ridge: float = 1.0) -> LanguageModel | None:
    """Fit one kernel ridge regression for each language against the rest, on Nyström features.

    Trains on ``per_language`` different rows of each language at most (all, if
    it has fewer), chosen by a hash of id and text; the first of them serve as
    landmarks.
    Rows with a null text or language are left out. Without any labelled row
    the result is None.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where("text IS NOT NULL AND lang IS NOT NULL")
    chosen = training_texts(rows, per_language)
    if chosen is None:
        return None

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (part for batch in text_blocks(batches) for part in _parts(batch)):
            bits = np.packbits(presence(block.column("text")) > 0, axis=1)
            yield pa.RecordBatch.from_arrays([block.column("lang"), block.column("draw"),
                                              pa.array([b.tobytes() for b in bits], pa.binary())], ["lang", "draw", "bits"])

    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    first = (chosen.select("lang", "draw", F.lower("text").alias("text")).mapInArrow(packed, "lang string, draw bigint, bits binary")
             .withColumn("place", place).where(F.col("place") <= per_language))
    sample = sorted((r["draw"], r["lang"], bytes(r["bits"])) for r in first.collect())
    if not sample:
        return None
    languages = sorted({lang for _, lang, _ in sample})
    bits = np.frombuffer(b"".join(b for *_, b in sample), np.uint8).reshape(len(sample), -1)
    label = np.array([languages.index(lang) for _, lang, _ in sample])
    first = np.sort(np.concatenate([np.flatnonzero(label == k)[:landmarks_per_language] for k in range(len(languages))]))
    found = np.unpackbits(bits, axis=1).astype(np.float32)
    among = kernel(found[first], found[first]).astype(np.float64)
    values, vectors = np.linalg.eigh(among)
    keep = values > 1e-6 * values[-1]
    root = vectors[:, keep] / np.sqrt(values[keep])
    features = kernel(found, found[first]) @ root
    # Each language weighs as much as all the others together.
    own = np.bincount(label, minlength=len(languages))
    weights = []
    for k in range(len(languages)):
        mine = label == k
        weight = np.where(mine, 0.5 / own[k], 0.5 / max(1, len(label) - own[k])) * len(label)
        gram = features.T @ (features * weight[:, None]) + ridge * np.eye(features.shape[1])
        weights.append(np.linalg.solve(gram, features.T @ (weight * np.where(mine, 1.0, -1.0))))
    return LanguageModel(languages, bits[first], (root @ np.array(weights).T).astype(np.float32))


def _parts(block: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    for at in range(0, block.num_rows, rows):
        yield block.slice(at, rows)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """Predict each text's language.

    Returns the struct ``row`` with all input columns, ``lang_pred`` and
    ``score`` (0 to 1; one half is the border between a language and the rest).
    A text that is null or has no letter is ``und`` with score 0, as is every
    text if there is no model. Repeated rows get the same prediction each; an
    empty table gives no rows.
    """
    texts = F.col(text_col)
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
                       F.when(has_letter(texts), F.lower(texts)).alias("text"))
    schema = T.StructType([rows.schema["row"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        landmarks = np.unpackbits(model.landmarks, axis=1).astype(np.float32) if model else None
        for block in (part for batch in text_blocks(batches) for part in _parts(batch)):
            known = block.column("text").is_valid().to_numpy(zero_copy_only=False)
            if model:
                scores = model.scores(presence(block.column("text")), landmarks)
                best = scores.argmax(1)
                score = np.where(known, np.clip((scores[np.arange(len(best)), best] + 1) / 2, 0, 1), 0).astype(np.float64)
                names = [model.languages[k] if ok else UNDETERMINED for k, ok in zip(best, known)]
            else:
                score, names = np.zeros(block.num_rows), [UNDETERMINED] * block.num_rows
            yield pa.RecordBatch.from_arrays([block.column("row"), pa.array(names, pa.string()), pa.array(score)], schema.names)

    return rows.mapInArrow(predict, schema)
