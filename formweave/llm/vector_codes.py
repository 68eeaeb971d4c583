"""Compressing vectors to one codebook entry per part, with assignments that skip most exact comparisons.

Each part of each vector keeps a lower bound on its distance to every entry but its own, stamped with
the round in which it was measured. All earlier codebooks are kept, so the bound is corrected by how
far an entry truly lies from where it was then. That is never more than the sum of its moves in
between, which usually point in different directions. Only parts whose own entry is not nearer than
the corrected bound are compared with the whole codebook again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formweave.llm.tables import read, stored

PARTS = 4
#: Float arithmetic on whole numbers is exact up to this one.
EXACT = 2**53
STATE = "vec_id long, label int, vector array<int>, codes array<int>, bounds array<double>, stamps array<int>"
_NAMES = [field.split()[0] for field in STATE.split(", ")]


def squared_distances(own: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Exact squared distances of each row of ``own`` to each entry of ``book``, both of whole numbers."""
    most = max(int(np.abs(own).max(initial=0)), int(np.abs(book).max(initial=0)))
    if 4 * most * most * own.shape[1] < EXACT:
        a, b = own.astype(np.float64), book.astype(np.float64)
        return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)
    return np.stack([((own - entry) ** 2).sum(1) for entry in book], axis=1)


def assign(own, books, code=None, bound=None, stamp=None):
    """Assign part vectors to the nearest entry of the last of ``books``; ties go to the lower index.

    ``code, bound, stamp`` are the results of an earlier round, or None in the first. Returns the new
    ones, the squared distances to the assigned entries, and which vectors were compared with all entries.
    """
    now, latest = books[-1], len(books) - 1
    if code is None:
        code, stamp = np.zeros(len(own), np.int64), np.zeros(len(own), np.int64)
        bound = np.full(len(own), -np.inf)
    moved = np.stack([np.sqrt(((now - then) ** 2).sum(1, dtype=np.float64)) for then in books])
    # How far any entry other than a given one has moved since each round.
    first = moved.argmax(1)
    others = moved.copy()
    others[np.arange(len(books)), first] = 0
    away = np.where(np.arange(len(now)) == first[:, None], others.max(1)[:, None], moved.max(1)[:, None])
    error = ((own - now[code]) ** 2).sum(1)
    # The margin exceeds the rounding errors of the square roots.
    open_ = np.flatnonzero(~(np.sqrt(error) + away[stamp, code] < bound * (1 - 1e-9)))
    if len(open_):
        far = squared_distances(own[open_], now)
        best = far.argmin(1)
        code, bound, stamp = code.copy(), bound.copy(), stamp.copy()
        rows = np.arange(len(open_))
        code[open_], error[open_], stamp[open_] = best, far[rows, best], latest
        far[rows, best] = np.iinfo(np.int64).max
        bound[open_] = np.sqrt(far.min(1)) if far.shape[1] > 1 else np.inf
    return code, bound, stamp, error, open_


def _matrix(column: pa.Array, dtype=np.int64) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def _lists(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.reshape(-1), kind))


def _assigned(batch: pa.RecordBatch, books: list[np.ndarray]):
    """Codes, bounds, stamps and errors of a batch, a column for each part."""
    own = np.split(_matrix(batch.column(2)), PARTS, axis=1)
    before = [[None] * PARTS] * 3
    if len(books) > 1:
        kinds = np.int64, np.float64, np.int64
        before = [_matrix(batch.column(3 + i), kind).T for i, kind in enumerate(kinds)]
    found = [assign(own[p], [b[p] for b in books], *(values[p] for values in before)) for p in range(PARTS)]
    return [np.stack(values, axis=1) for values in list(zip(*found))[:4]]


def _rounds(books: list[np.ndarray]):
    """From vectors with the state of the last round to the same with the state of this one."""

    def rounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes, bounds, stamps, _ = _assigned(batch, books)
                state = [_lists(codes, pa.int32()), _lists(bounds, pa.float64()), _lists(stamps, pa.int32())]
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], *state], _NAMES)

    return rounds


def _sums(entries: int):
    """From vectors and codes to sums for each entry: its number of parts, then their components."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own, codes = _matrix(batch.column(0)).reshape(batch.num_rows, PARTS, -1), _matrix(batch.column(1))
                if total is None:
                    total = np.zeros((PARTS, entries, own.shape[2] + 1), np.int64)
                for p in range(PARTS):
                    np.add.at(total[p], codes[:, p], np.insert(own[:, p], 0, 1, axis=1))
        if total is not None:
            flat = total.reshape(-1)
            at = np.flatnonzero(flat)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(flat[at])], ["at", "total"])

    return sums


def _coded(books: list[np.ndarray]):
    """From vectors with the state of the last round to their final codes and errors."""

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes, _, _, errors = _assigned(batch, books)
                text = codes.astype(np.uint8).tobytes().hex()
                text = [text[i : i + 2 * PARTS] for i in range(0, len(text), 2 * PARTS)]
                columns = [batch.column(0), batch.column(1), pa.array(text, pa.string()), pa.array(errors.sum(1))]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    return coded


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``vec_id, label, vector`` of all vectors without null or non-finite components, in 1024ths rounded down.

    Vectors shorter than the longest count as ending in zeros, as do all if the length is no multiple
    of the number of parts. Components are held within a range in which all distances fit 64 bits:
    beyond plus or minus 180,000 for 64 of them.
    """
    x = F.col(vector_col)
    sound = vectors.filter(x.isNotNull() & F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False))))
    longest = sound.agg(F.max(F.size(x))).first()[0] or 1
    length = -(-max(longest, 1) // PARTS) * PARTS
    most = float(int((2**62 / length) ** 0.5 / 2))
    whole = F.transform(x, lambda v: F.floor(F.least(F.greatest(v.cast("double") * 1024, F.lit(-most)), F.lit(most))).cast("int"))
    padded = F.concat(whole, F.array_repeat(F.lit(0), F.lit(length) - F.size(x)))
    return sound.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("int").alias("label"), padded.alias("vector")
    )


def compress(
    vectors: DataFrame,
    entries: int = 256,
    rounds: int = 4,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> tuple[DataFrame, np.ndarray]:
    """Learn a codebook for each of four parts of the vectors, and code every vector by it.

    Returns ``vec_id, label, code, error`` per vector, and the codebooks as parts x entries x length.
    A codebook starts as the parts of the vectors with the smallest identifiers (at most 256, null
    last) and takes ``rounds`` means, each rounded down; an entry without parts stays as it is. Errors
    are exact squared distances in 1024ths. Vectors that are null, or that hold a null or non-finite
    component, are left out; see :func:`whole_vectors` for odd lengths. Repeated rows are coded like
    others. An empty table has empty codebooks.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    table = stored(whole_vectors(vectors, id_col, vector_col, label_col), "vectors")
    chosen = table.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    if not chosen:
        return table.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((PARTS, 0, 0), np.int64)
    first = np.array([row.vector for row in chosen], np.int64)
    books = [np.stack(np.split(first, PARTS, axis=1))]
    for _ in range(rounds):
        table = stored(table.mapInArrow(_rounds(books), STATE), "vector_codes")
        totals = table.select("vector", "codes").mapInArrow(_sums(len(first)), "at long, total long")
        sums = np.zeros((PARTS, len(first), books[0].shape[2] + 1), np.int64)
        # One row for each component of the codebooks, whose size is fixed.
        found = totals.groupBy("at").agg(F.sum("total").alias("total")).toPandas()
        sums.reshape(-1)[found["at"]] = found["total"]
        count = sums[:, :, :1]
        books.append(np.where(count > 0, sums[:, :, 1:] // np.maximum(count, 1), books[-1]))
    return table.mapInArrow(_coded(books), "vec_id long, label int, code string, error long"), books[-1]


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The codes and errors of all embeddings, with the error summed over each label."""
    coded, books = compress(read(spark, folder, "embeddings"))
    coded = stored(coded, "coded")
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
