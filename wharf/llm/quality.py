"""Document quality by a regularised quadratic discriminant.

Each whole text becomes a few statistics, transformed to be roughly normal.  Each
class of the labelled documents gets a mean and a covariance, shrunk towards a
diagonal one.  A document's score is the logistic of the difference between the
two classes' log-densities, from their Mahalanobis distances.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.words import Words, ordered, text_slices, words_of
from wharf.session import materialize
from wharf.sources.tables import read_table

THRESHOLD = 0.3
SHRINKAGE = 0.1

#: Byte classes whose share of a text is a statistic, with their usual share in
#: prose: capitals, digits, line ends, sentence marks, two groups of other marks.
_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"\n", b".,;:?", b"!|", b"#$%&*+/<=>@\\^_`{}~"]
_USUAL = [0.03, 0.002, 0.005, 0.03, 0.001, 0.001]
#: Every text is measured as if so many bytes and words of usual prose came with
#: it, so that a few words aren't judged by shares that mean nothing yet.
_BYTES, _WORDS = 120, 20
_TABLE = np.full(256, len(_CLASSES), np.uint8)
for _k, _members in enumerate(_CLASSES):
    _TABLE[list(_members)] = _k
STATISTICS = len(_CLASSES) + 4


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of transformed statistics per document; an empty one has those of usual prose."""
    words, bounds = words_of(data, offsets)
    docs, sizes, counts = len(offsets) - 1, np.diff(offsets), np.diff(bounds)
    out = np.zeros((docs, STATISTICS))
    some, n = sizes + _BYTES, counts + _WORDS
    kinds, ends = _TABLE[data], offsets.tolist()
    totals = np.array([np.bincount(kinds[a:b], minlength=len(_CLASSES) + 1) for a, b in zip(ends, ends[1:], strict=False)])
    for k in range(len(_CLASSES)):
        out[:, k] = np.sqrt((totals[:, k] + _USUAL[k] * _BYTES) / some)
    repeats = np.concatenate(([0, 0], np.cumsum(words[1:] == words[:-1])))[:len(words) + 1]
    starts = ordered(Words(words, bounds))[1]
    cuts, filled = np.searchsorted(starts, bounds), np.flatnonzero(counts)
    distinct, most = np.diff(cuts), np.zeros(docs)
    if len(filled):
        most[filled] = np.maximum.reduceat(np.diff(starts, append=len(words)), cuts[filled])
    inner = np.minimum(bounds[:-1] + 1, bounds[1:])
    out[:, -4] = np.sqrt((repeats[bounds[1:]] - repeats[inner] + 0.01 * _WORDS) / n)
    out[:, -3] = np.log(distinct + _WORDS) / np.log(n)
    out[:, -2] = np.sqrt((most + 0.08 * _WORDS) / n)
    out[:, -1] = np.log(some / n)
    return out


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in text_slices(batch.column(1)):
            rows = statistics(data, offsets)
            cuts = np.arange(0, rows.size + 1, STATISTICS, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.ListArray.from_arrays(pa.array(cuts), pa.array(rows.ravel()))],
                                             ["doc_id", "statistics"])


def measured(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` of every document."""
    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(_measure, "doc_id bigint, statistics array<double>")


class Discriminant:
    """Means, whitening matrices and log-determinants of the two classes."""

    def __init__(self, count: np.ndarray, total: np.ndarray, squares: np.ndarray, shrinkage: float = SHRINKAGE):
        """``count``, ``total`` and ``squares`` hold each class's size, sums and sums of products."""
        self.prior = float(np.log((count[1] + 1) / (count[0] + 1)))
        self.means, self.whiten, self.spread = [], [], []
        size = np.maximum(count, 1)
        for k in (0, 1):
            mean = total[k] / size[k]
            covariance = squares[k] / size[k] - np.outer(mean, mean)
            diagonal = np.diag(np.diag(covariance)) + 1e-4 * np.eye(len(mean))
            root = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * diagonal + 1e-4 * np.eye(len(mean)))
            self.means.append(mean)
            self.whiten.append(np.linalg.inv(root))
            self.spread.append(2 * float(np.log(np.diag(root)).sum()))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1, between 0 and 1."""
        density = [-0.5 * ((((rows - m) @ w.T) ** 2).sum(1) + s) for m, w, s in zip(self.means, self.whiten, self.spread, strict=True)]
        return 1 / (1 + np.exp(-np.clip(density[1] - density[0] + self.prior, -500, 500)))


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per class, the summed products of all pairs of statistics, with a constant 1 as the first."""
    sums = np.zeros((2, STATISTICS + 1, STATISTICS + 1))
    for batch in batches:
        labels = batch.column(0).to_numpy()
        rows = batch.column(1).flatten().to_numpy().reshape(-1, STATISTICS)
        for k in (0, 1):
            own = np.column_stack((np.ones((labels == k).sum()), rows[labels == k]))
            sums[k] += own.T @ own
    yield pa.RecordBatch.from_arrays([pa.array([0, 1], pa.int32()), pa.array(list(sums.reshape(2, -1)), pa.list_(pa.float64()))], ["label", "sums"])


def fit(labelled: DataFrame) -> Discriminant:
    """Fit on all rows of ``label`` (0 or 1) and ``statistics``.

    Only sums come to the driver, one row per class and pair of statistics.
    Without labels of a class, that class is a unit normal at zero.
    """
    parts = labelled.select(F.col("label").cast("int"), "statistics").mapInArrow(_products, "label int, sums array<double>")
    sums = parts.select("label", F.posexplode("sums")).groupBy("label", "pos").agg(F.sum("col").alias("sum")).collect()
    moments = np.zeros((2, (STATISTICS + 1) ** 2))
    for row in sums:
        moments[row["label"], row["pos"]] = row["sum"]
    moments = moments.reshape(2, STATISTICS + 1, STATISTICS + 1)
    for k in (0, 1):
        if not moments[k, 0, 0]:
            moments[k] = np.eye(STATISTICS + 1)
    return Discriminant(moments[:, 0, 0], moments[:, 0, 1:], moments[:, 1:, 1:])


def _scored(model: Discriminant) -> Callable:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(rows))], ["doc_id", "score"])

    return work


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept from the fit, to measure accuracy on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def quality_scores(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Score every document: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    ``labels`` has ``doc_id`` and ``quality``; a fifth of its documents, by the
    CRC-32 of the id, is held out.  Null or empty texts are scored like usual
    prose.  Repeated rows and rows without an id are scored like any other;
    labels other than 0 and 1 are left out.
    """
    rows = materialize(measured(documents), "statistics")
    known = (labels.select(F.col("doc_id").cast("bigint"), F.col("quality").alias("label")).where("label in (0, 1) and doc_id is not null")
             .where(~held_out()))
    model = fit(rows.join(known, "doc_id").select("label", "statistics"))
    scores = rows.mapInArrow(_scored(model), "doc_id bigint, score double")
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def good_documents(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least ``threshold``, without a shuffle of their texts."""
    known = labels.select(F.col("doc_id").cast("bigint"), F.col("quality").alias("label")).where("label in (0, 1) and doc_id is not null").where(~held_out())
    model = fit(measured(documents).join(known, "doc_id").select("label", "statistics"))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        rows = [statistics(data, offsets) for _, _, data, offsets in text_slices(texts)]
        return pa.array(model.score(np.concatenate(rows)) if rows else [], pa.float64())

    return documents.where(score(F.col("text").cast("string")) >= threshold)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document, learnt from the labels."""
    return quality_scores(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
