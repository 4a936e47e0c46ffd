"""Score documents by a stupid-backoff trigram model of the corpus they are in.

Documents are dealt into blocks.  Each block sends its distinct n-grams, with
their counts, to tables partitioned by n-gram hash, which add up all blocks and
send the totals back.  A block then joins the totals to the n-grams of its
documents and sums their log-scores.  N-grams travel as packed arrays, once per
block, so a frequent one costs no more than a rare one.

A document's own n-grams don't count for it: it is scored by the other documents.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.words import constants, mix, text_slices, words_of
from wharf.sources.tables import read_table

ORDER = 3
BACKOFF = 0.4
#: Bytes of text in a block, and in the texts whose n-grams one count table holds.
BLOCK_BYTES = 4 << 20

#: Bits by which n-gram hashes are cut.  52 are left: among a trillion n-grams, one
#: in 4500 shares its count with another.
CUT = np.uint64(12)

_PLACE = constants(ORDER * ORDER, 11).reshape(ORDER, ORDER)


def _packed(values: np.ndarray) -> bytes:
    """Compress 64-bit numbers byte plane by byte plane, after their count.

    High bytes are mostly zero; an entropy coder shrinks them to a few bits, which
    the shuffle's own compression doesn't.
    """
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    planes = pa.decompress(data[8:], 8 * int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _grams(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document and place in it of every word, and a hash per word and order.

    The n-gram that ends in a word is 0 where the document has too few words
    before it; a real hash is never 0.
    """
    words, counts = [], []
    for _, _, data, offsets in text_slices(table["text"]):
        found = words_of(data, offsets)
        words.append(found.hashes)
        counts.append(np.diff(found.bounds))
    hashes, counts = np.concatenate(words), np.concatenate(counts)
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)
    grams = np.zeros((ORDER, len(hashes)), np.uint64)
    for n in range(ORDER):
        total = np.zeros(len(hashes), np.uint64)
        for back in range(n + 1):
            total[back:] += hashes[:len(hashes) - back] * _PLACE[n, back]
        grams[n] = np.where(place >= n, np.maximum(mix(total) >> CUT, np.uint64(1)), 0)
    return np.repeat(np.arange(len(counts)), counts), place, grams


def _asked(parts: int) -> Callable:
    """Per block: its distinct n-grams and their counts, cut by hash; n-gram 0 counts all words."""

    def work(table: pa.Table) -> pa.Table:
        _, _, grams = _grams(table)
        hashes, counts = np.unique(grams[grams > 0], return_counts=True)
        hashes, counts = np.concatenate(([np.uint64(0)], hashes)), np.concatenate(([grams.shape[1]], counts))
        part = ((hashes >> (np.uint64(32) - CUT)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        cuts = np.searchsorted(part, np.arange(parts + 1))
        filled = np.flatnonzero(np.diff(cuts))
        return pa.table({
            "part": pa.array(filled), "block": pa.array(np.full(len(filled), table["block"][0].as_py())),
            "grams": pa.array([_packed(np.diff(hashes[cuts[p]:cuts[p + 1]], prepend=np.uint64(0))) for p in filled], pa.binary()),
            "counts": pa.array([_packed(counts[cuts[p]:cuts[p + 1]]) for p in filled], pa.binary())})

    return work


def _counted(table: pa.Table) -> pa.Table:
    """Per part of the hash space: the total of every n-gram, for each block that asked."""
    grams = [np.cumsum(_unpacked(x), dtype=np.uint64) for x in table["grams"].to_pylist()]
    counts = np.concatenate([_unpacked(x) for x in table["counts"].to_pylist()])
    known, which = np.unique(np.concatenate(grams), return_inverse=True)
    totals = np.bincount(which, counts, len(known)).astype(np.uint64)[which]
    cuts = np.cumsum([len(x) for x in grams])[:-1]
    return pa.table({"block": table["block"], "part": table["part"], "counts": pa.array([_packed(x) for x in np.split(totals, cuts)], pa.binary())})


def _scored(docs: pa.Table, totals: pa.Table) -> pa.Table:
    """Join the totals to the n-grams of a block's documents and sum up each document."""
    doc, place, grams = _grams(docs)
    answer = np.concatenate([_unpacked(x) for x in totals.sort_by("part")["counts"].to_pylist()]).astype(np.float64)
    known, which = np.unique(np.concatenate(([np.uint64(0)], grams.ravel())), return_inverse=True)
    which = which[1:].reshape(grams.shape)
    words = np.bincount(doc, minlength=len(docs))
    others = answer[0] - words[doc]
    count = np.empty(grams.shape)
    for n in range(ORDER):
        _, at, own = np.unique(doc * len(known) + which[n], return_inverse=True, return_counts=True)
        count[n] = answer[which[n]] - own[at]
    # A word no other document has counts as half a word.
    score = np.log(np.maximum(count[0], 0.5) / np.maximum(others, 1)) + (ORDER - 1) * np.log(BACKOFF)
    for n in range(1, ORDER):
        before = np.concatenate(([0.0], count[n - 1][:-1]))
        seen = (place >= n) & (count[n] > 0)
        score = np.where(seen, np.log(np.where(seen, count[n], 1) / np.where(seen, np.maximum(before, count[n]), 1)) + (ORDER - 1 - n) * np.log(BACKOFF), score)
    total = np.bincount(doc, score, len(docs))
    return pa.table({"doc_id": docs["doc_id"], "n_words": pa.array(words), "log_score": pa.array(total),
                     "word_score": pa.array(np.where(words > 0, total / np.maximum(words, 1), np.nan), from_pandas=True)})


def corpus_scores(documents: DataFrame) -> DataFrame:
    """Score every document by the n-grams of all others.

    Returns ``doc_id``, ``n_words``, ``log_score`` (the sum over its words) and
    ``word_score`` (their mean, to compare texts of different length).

    Null and blank texts have no words, a sum of 0 and a null mean.  Repeated rows
    are scored like different documents that have each other's text; rows without
    an id are scored too.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // BLOCK_BYTES
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(parts)).cast("bigint"))
    asked = dealt.groupBy("block").applyInArrow(_asked(parts), "part bigint, block bigint, grams binary, counts binary")
    totals = asked.groupBy("part").applyInArrow(_counted, "block bigint, part bigint, counts binary")
    return dealt.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        _scored, "doc_id bigint, n_words bigint, log_score double, word_score double")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language-model score of every document."""
    return corpus_scores(read_table(spark, sf_dir, "documents"))
