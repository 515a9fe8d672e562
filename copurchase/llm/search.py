"""Nearest-vector searches: a stated set of query rows against all rows, a part of them at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that one task searches at a time.
PART_ROWS = 50_000
PIVOTS = 32
PROJECTIONS = 80
#: Half the first windows' width, in standard deviations of all projections, and how much wider each further one is.
FIRST_REACH, WIDER = 0.7, 1.15
#: The share of its windows that a vector has to lie in to be scored.
COLLISION_SHARE = 0.375
#: Windows suffice once this share of all vectors, beside the wanted ones, is scored. Vectors without
#: clusters are almost equally far apart, so a lower share loses neighbours.
SPARE_SHARE = 0.35

#: Searches one part: gets the number wanted, and returns for a query the positions and scores of at least its best rows.
Search = Callable[[np.ndarray, int], tuple[np.ndarray, np.ndarray]]


def _usable(batch: pa.RecordBatch, zeros: bool) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors by vector length, without vectors that hold nulls or non-finite numbers."""
    ids, vectors = batch.column("id"), batch.column("vector")
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    found = {}
    for length in np.unique(lengths[lengths > 0]).tolist():
        own = pa.array(lengths == length)
        values = vectors.filter(own).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
        good = np.isfinite(values).all(1) & (zeros | values.any(1))
        found[length] = ids.filter(own).to_numpy()[good], values[good]
    return found


def _one_each(ids: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row for each id: of several, the one whose vector comes first in order."""
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*values.T[::-1], ids))
        ids, values = ids[order], values[order]
        first = np.diff(ids, prepend=ids[0] - 1) != 0
        ids, values = ids[first], values[first]
    return ids, values


def search_rows(vectors: DataFrame, queries: Column, count: int, index: Callable[[np.ndarray], Search],
                prepare: Callable[[np.ndarray], np.ndarray], zeros: bool, score: str, id_col: str, vector_col: str) -> DataFrame:
    """The ``count`` highest-scoring rows for each query row: ``query_id``, ``rank``, ``vec_id``, ``score`` (of that type).

    Rows are dealt over parts by id, and each query goes to every part, where
    an index finds its best rows; the best of all parts remain.
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"),
                          queries.alias("asks")).where("id IS NOT NULL")
    parts = max(vectors.sparkSession.sparkContext.defaultParallelism, vectors.count() // PART_ROWS + 1)
    part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    placed = (rows.select("id", "vector", F.lit(False).alias("asks"), part.alias("part"))
              .union(rows.where("asks").select("id", "vector", "asks", everywhere.alias("part"))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A part's rows come first, then the queries."""
        held: dict[int, list] = {}
        indexes: dict[int, tuple[np.ndarray, Search]] = {}
        for batch in batches:
            asks = batch.column("asks")
            for length, rows in _usable(batch.filter(pc.invert(asks)), zeros).items():
                held.setdefault(length, []).append(rows)
            for length, (ids, values) in _usable(batch.filter(asks), zeros).items():
                if length in held:
                    own, found = _one_each(*map(np.concatenate, zip(*held.pop(length))))
                    indexes[length] = own, index(prepare(found)) if len(own) else None
                if length not in indexes or not len(indexes[length][0]):
                    continue
                own, nearest = indexes[length]
                out = []
                for query_id, query in zip(ids, prepare(values)):
                    at, scores = nearest(query, count + 1)  # one more, for the query's own row
                    other = own[at] != query_id
                    at, scores = at[other], scores[other]
                    best = np.lexsort((own[at], -scores))[:count]
                    out.append((np.full(len(best), query_id), own[at[best]], scores[best]))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["query_id", "vec_id", "score"])

    found = (placed.repartitionById(parts, F.col("part")).sortWithinPartitions("asks").drop("part")
             .mapInArrow(search, f"query_id bigint, vec_id bigint, score {score}"))
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))  # a repeated query row finds the same
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def pivot_table(values: np.ndarray) -> Search:
    """Exact search: distances to pivots bound each row's score, and rows are scored from the highest bound on.

    Of all pivots, the one with the largest difference between its distances to
    query and row gives the highest lower bound of their distance, and with the
    lengths of both an upper bound of the inner product. Scoring stops when no
    bound reaches the last wanted score. Where scores are too large for exact
    floating-point sums, those that can be among the best are summed anew as 64-bit integers.
    """
    squares = (values * values).sum(1)
    longest = squares.max()
    pivots, nearest = [int(squares.argmax())], np.full(len(values), np.inf)
    distance = lambda to: np.sqrt(np.maximum(squares + to @ to - 2 * (values @ to), 0))
    table = []
    for _ in range(min(PIVOTS, len(values))):  # each pivot is the row farthest from those before
        table.append(distance(values[pivots[-1]]))
        nearest = np.minimum(nearest, table[-1])
        pivots.append(int(nearest.argmax()))
    table, at_pivots = np.array(table), values[pivots[:len(table)]]

    def search(query: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        own = np.sqrt(((at_pivots - query) ** 2).sum(1))
        apart = np.abs(table - own[:, None]).max(0)
        # More than bounds and scores can lose by rounding; half a unit is enough for usual, small whole numbers.
        slack = 0.5 + 1e-12 * (longest + query @ query)
        bound = (squares + query @ query - apart ** 2) / 2 + slack
        order = np.argsort(-bound)
        scores, done, step = np.zeros(0), 0, 8 * count
        while done < len(order) and (done < count or bound[order[done]] >= np.partition(scores, -count)[-count]):
            scores = np.concatenate([scores, values[order[done:done + step]] @ query])
            done, step = done + step, 2 * step
        at = order[:len(scores)]
        if longest * (query @ query) < 2.0 ** 104:  # every sum stays below 2^52, so none was rounded
            return at, scores.astype(np.int64)
        at = at[scores >= np.partition(scores, -min(count, len(scores)))[-min(count, len(scores))] - slack]
        return at, values[at].astype(np.int64) @ query.astype(np.int64)

    return search


def exact_top(vectors: DataFrame, queries: Column, count: int = 10, scale: int = 1024,
              id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The rows with the highest integer inner product for each query row, exactly.

    Each component x counts as floor(``scale`` * x). ``queries`` is a condition
    on the rows. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``, which has to fit 64 bits; ties go to the smaller id. Rows with a null id, and vectors that
    are null, empty or hold a null or non-finite component, take no part; vectors
    are compared with those of their own length; of rows with the same id one
    counts. An empty table gives no rows; other columns are ignored.
    """
    whole = lambda values: np.floor(scale * values)
    return search_rows(vectors, queries, count, pivot_table, whole, True, "bigint", id_col, vector_col)


def collision_index(values: np.ndarray) -> Search:
    """Approximate search by how often a row lies near the query on random lines.

    Each line holds the rows in the order of their projections. Windows centred
    on the query widen with the search radius, so one sorted array serves every
    radius; rows found in enough windows are scored. One more component makes
    all rows equally long, so that the nearest row has the largest inner product.
    """
    squares = (values * values).sum(1)
    padded = np.column_stack([values, np.sqrt(np.maximum(squares.max() - squares, 0))])
    lines = np.random.default_rng(7).standard_normal((padded.shape[1], PROJECTIONS))
    projected = (padded @ lines).T
    order = np.argsort(projected, axis=1).astype(np.int32)
    projected = np.take_along_axis(projected, order, 1)
    first_reach = FIRST_REACH * projected.std()
    least = int(np.ceil(COLLISION_SHARE * PROJECTIONS))

    def search(query: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        centre = query * (np.sqrt(squares.max()) / np.sqrt(query @ query)) @ lines[:-1]
        hits = np.zeros(len(values), np.int64)
        middle = [int(np.searchsorted(line, c)) for line, c in zip(projected, centre)]
        low, high, reach = middle, middle, first_reach
        enough = min(len(values), count + int(SPARE_SHARE * len(values)))
        while True:
            wider_low = [int(np.searchsorted(line, c - reach)) for line, c in zip(projected, centre)]
            wider_high = [int(np.searchsorted(line, c + reach, side="right")) for line, c in zip(projected, centre)]
            added = [o[a:b] for o, a, b in zip(order, wider_low, low)] + [o[a:b] for o, a, b in zip(order, high, wider_high)]
            hits += np.bincount(np.concatenate(added), minlength=len(values))
            low, high = wider_low, wider_high
            close = np.flatnonzero(hits >= least)
            if len(close) >= enough:
                scores = values[close] @ query
                close = close[scores >= np.partition(scores, -min(count, len(scores)))[-min(count, len(scores))] - 1e-9 * np.abs(scores).max()]
                return close, (values[close] * query).sum(1)  # summed alike for each row, so that equal vectors tie
            reach = reach * WIDER if reach else 1.0

    return search


def near_top(vectors: DataFrame, queries: Column, count: int = 20,
             id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """About the rows with the largest inner product for each query row, found by collision counting.

    Scores are exact inner products in double precision. Columns, ties and rows
    that take no part are those of ``exact_top``; zero vectors take no part either.
    """
    return search_rows(vectors, queries, count, collision_index, lambda values: values, False, "double", id_col, vector_col)
