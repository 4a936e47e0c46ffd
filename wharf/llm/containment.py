"""Find short items inside long documents: size-partitioned MinHash search.

Items are partitioned by size into classes, each twice as large as the one
before.  For each class, documents are read as overlapping windows just long
enough to hold any item of the class whole, so that an item inside a document
of any length has a high Jaccard similarity with some window.  Item and window
collide when they share one of ``BANDS`` minwise hashes.  Colliding pairs are
verified by exact containment of the item's shingles in the document's.

A passage that holds three quarters of an item's shingles has a similarity of at
least 0.27 with its window, so a pair is missed with a probability of at most
(1 - 0.27) ** BANDS, some 0.00004.

Items shorter than a shingle form classes by their number of words, and are found
as exact runs of that many words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.llm.words import SPACE, Words, constants, distinct, mix, shingles_of, smallest, text_slices, words_of
from wharf.session import materialize

#: Bands of one minwise hash each.
BANDS = 32
#: Words of a shingle.
WIDTH = 5
#: Bits of the maps that tell which hashes can belong to an item.  Their size is
#: fixed whatever the number of items; with more items they let more through.
MAP_BITS = 1 << 23

_FACTORS = constants(BANDS, 5)
_PROBES = constants(2, 6)


def _class(size: int) -> int:
    """The class of items of ``size`` shingles: the power of two not below it."""
    return 1 << max(0, int(size) - 1).bit_length()


def _keys(tokens: np.ndarray, size_class: int) -> np.ndarray:
    """One key per minwise hash, different in each class and band."""
    return mix(tokens ^ constants(BANDS, 7 + size_class))


def _places(hashes: np.ndarray) -> list[np.ndarray]:
    return [((hashes * p) >> np.uint64(32)) & np.uint64(MAP_BITS - 1) for p in _PROBES]


def _known(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Positions of the hashes that the map may hold."""
    first, second = _PROBES
    at = np.flatnonzero(bits[((hashes * first) >> np.uint64(32)) & np.uint64(MAP_BITS - 1)])
    return at[bits[((hashes[at] * second) >> np.uint64(32)) & np.uint64(MAP_BITS - 1)]]


def _item_rows(between: np.ndarray) -> Callable:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(1)):
                words = words_of(data, offsets, between)
                counts = np.diff(words.bounds).tolist()
                items = shingles_of(words, WIDTH)
                tokens, rows, sets = smallest(items, _FACTORS), [], distinct(items)
                for i in range(last - first):
                    own = sets.hashes[sets.bounds[i]:sets.bounds[i + 1]]
                    if 0 < counts[i] < WIDTH:
                        # Its only shingle is its key; its class is below 0.
                        places = np.concatenate([x + np.uint64(MAP_BITS) for x in _places(own)])
                        rows.append((batch.column(0)[first + i].as_py(), -counts[i], own.view(np.int64), own.view(np.int64), places.view(np.int64)))
                    elif len(own):
                        c = _class(len(own))
                        places = np.concatenate([*_places(own), *(x + np.uint64(MAP_BITS) for x in _places(_keys(tokens[i], c)))])
                        rows.append((batch.column(0)[first + i].as_py(), c, own.view(np.int64), _keys(tokens[i], c).view(np.int64), places.view(np.int64)))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 3), strict=True)],
                        ["item", "class", "shingles", "keys", "places"])

    return work


def _suspects(classes: list[int], packed: bytes, between: np.ndarray) -> Callable:
    """Documents with windows that collide with an item, and the keys in common."""

    def windows(items: Words, hits: np.ndarray, size_class: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, first and end shingle of each window of the class that has a hit."""
        step = max(1, size_class // 4)
        width = size_class + step - 1
        doc = np.searchsorted(items.bounds, hits, "right") - 1
        place = hits - items.bounds[doc]
        spread = np.arange((width - 1) // step + 1)
        number = place[:, None] // step - spread
        inside = (number >= 0) & (number * step + width > place[:, None])
        pairs = np.unique(np.stack([np.repeat(doc, inside.sum(1)), number[inside]]), axis=1)
        first = items.bounds[pairs[0]] + pairs[1] * step
        return pairs[0], first, np.minimum(first + width, items.bounds[pairs[0] + 1])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(np.frombuffer(packed, np.uint8)).view(bool)
        for batch in batches:
            for start, _, data, offsets in text_slices(batch.column(1)):
                items = shingles_of(words_of(data, offsets, between))
                hits = _known(items.hashes, bits[:MAP_BITS])
                found: dict[int, list[np.ndarray]] = {}
                for c in classes if len(hits) else ():
                    docs, first, end = windows(items, hits, c)
                    for a in range(0, len(docs), 4096):
                        own, sizes = docs[a:a + 4096], (end - first)[a:a + 4096]
                        bounds = np.concatenate(([0], np.cumsum(sizes)))
                        flat = np.arange(bounds[-1]) + np.repeat(first[a:a + 4096] - bounds[:-1], sizes)
                        keys = _keys(smallest(Words(items.hashes[flat], bounds), _FACTORS), c)
                        at = _known(keys.ravel(), bits[MAP_BITS:])
                        for doc, key in zip(own[at // BANDS].tolist(), keys.ravel()[at], strict=True):
                            found.setdefault(doc, []).append(key)
                if found:
                    rows = pa.array([start + i for i in found])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(rows), batch.column(1).take(rows),
                         pa.array([np.unique(np.array(k, np.uint64)).view(np.int64) for k in found.values()], pa.list_(pa.int64()))],
                        ["doc", "text", "keys"])

    return work


def _runs(lengths: list[int], packed: bytes, between: np.ndarray) -> Callable:
    """Runs of so many words in each document that may be an item."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(np.frombuffer(packed, np.uint8)).view(bool)[MAP_BITS:]
        for batch in batches:
            for start, _, data, offsets in text_slices(batch.column(1)):
                words = words_of(data, offsets, between)
                for length in lengths:
                    runs = shingles_of(words, length)
                    at = _known(runs.hashes, bits)
                    if len(at):
                        docs = np.searchsorted(runs.bounds, at, "right") - 1
                        found = np.unique(np.stack([docs.astype(np.uint64), runs.hashes[at]]), axis=1)
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).take(pa.array(found[0].astype(np.int64) + start)), pa.array(found[1].view(np.int64))], ["doc", "key"])

    return work


def _verified(threshold: float, between: np.ndarray) -> Callable:
    """Items that the document before them contains; rows are sorted so that each text comes right before its items."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, own = None, np.empty(0, np.uint64)
        for batch in batches:
            docs, copies, items = (batch.column(i).to_pylist() for i in range(3))
            rows = []
            for i, item in enumerate(items):
                if item is None:
                    if (docs[i], copies[i]) != last:
                        last = docs[i], copies[i]
                        (_, _, data, offsets), = text_slices(batch.column(4).slice(i, 1))
                        own = distinct(shingles_of(words_of(data, offsets, between))).hashes
                else:
                    wanted = batch.column(3)[i].values.to_numpy().view(np.uint64)
                    at = np.searchsorted(own, wanted)
                    shared = int((own[np.minimum(at, len(own) - 1)] == wanted).sum()) if len(own) else 0
                    if shared >= threshold * len(wanted) - 1e-9:
                        rows.append((docs[i], item, len(wanted), shared))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)], ["doc", "item", "n_shingles", "n_shared"])

    return work


def contained_items(docs: DataFrame, items: DataFrame, doc_id: str, item_id: str, text: str = "text",
                    threshold: float = 0.75, between: np.ndarray = SPACE) -> DataFrame:
    """Pairs of a document and an item of which it holds ``threshold`` of the shingles.

    Both tables have an integer id and a text column.  Returns ``doc_id``,
    ``item_id``, ``n_shingles`` of the item, ``n_shared`` with the document and
    their quotient ``containment``; a document without items has no row.

    Null and blank texts hold nothing and lie in nothing.  An item of fewer than
    five words is one shingle, found in every document that holds those words in a row.
    Items with equal texts are all found.  Rows that repeat an id count once;
    rows without an id are left out.  Empty tables give an empty result.
    """
    short = items.where(F.col(item_id).isNotNull()).select(F.col(item_id).cast("bigint").alias("item"), F.col(text).cast("string").alias("text"))
    parts = materialize(short.mapInArrow(_item_rows(between), "item bigint, class bigint, shingles array<bigint>, keys array<bigint>, places array<bigint>"), "items")
    # Both of these are bounded: some 50 classes, and one row per 64 bits of the fixed maps.
    classes = sorted(row[0] for row in parts.select("class").distinct().collect())
    words = (parts.select(F.explode("places").alias("place")).groupBy(F.shiftright("place", 6).cast("int").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(63 - place % 64 as int))")).alias("bits")).toArrow())
    bits = np.zeros(2 * MAP_BITS // 64, np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    long = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("bigint").alias("doc"), F.col(text).cast("string").alias("text"))
    packed = bits.byteswap().tobytes()
    suspects = materialize(
        long.mapInArrow(_suspects([c for c in classes if c > 0], packed, between), "doc bigint, text string, keys array<bigint>")
        .withColumn("copy", F.xxhash64("text")), "suspects")
    pairs = (suspects.select("doc", "copy", F.explode("keys").alias("key"))
             .join(parts.where("class > 0").select("item", F.explode("keys").alias("key")), "key").select("doc", "copy", "item").distinct())
    # Each text travels once, however many items it may hold, and is read before them.
    wanted = pairs.join(parts.select("item", "shingles"), "item").select("doc", "copy", "item", "shingles", F.lit(None).cast("string").alias("text"))
    texts = suspects.selectExpr("doc", "copy", "cast(null as bigint) item", "cast(null as array<bigint>) shingles", "text")
    both = texts.union(wanted).repartition("doc", "copy").sortWithinPartitions("doc", "copy", F.col("item").asc_nulls_first())
    found = (both.mapInArrow(_verified(threshold, between), "doc bigint, item bigint, n_shingles bigint, n_shared bigint")
             .groupBy("doc", "item", "n_shingles").agg(F.max("n_shared").alias("n_shared")))
    lengths = [-c for c in classes if c < 0]
    if lengths:
        runs = long.mapInArrow(_runs(lengths, packed, between), "doc bigint, key bigint")
        brief = parts.where("class < 0").select("item", F.explode("keys").alias("key"))
        found = found.union(runs.join(brief, "key").select("doc", "item", F.lit(1).cast("bigint"), F.lit(1).cast("bigint")).distinct())
    return found.select(F.col("doc").alias(doc_id), F.col("item").alias(item_id), "n_shingles", "n_shared",
                        (F.col("n_shared") / F.col("n_shingles")).alias("containment"))
