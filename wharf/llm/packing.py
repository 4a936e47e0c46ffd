"""Pack documents into training sequences of several permitted lengths.

Lengths are counted in UTF-8 bytes, the tokens of a byte-level model, plus one
separator after each piece.  Longest pieces go first, each into the open sequence
with the least room that still holds it.  A piece that fits nowhere opens a new
sequence of the length that costs least per token it can expect to hold.  In the
end every sequence shrinks to the smallest permitted length for its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.sources.tables import read_table

CAPACITIES = (2048, 4096, 8192, 16384)
#: Fixed cost of one more sequence, in tokens.
SEQUENCE_COST = 32
#: Bytes of text packed together; sequences don't cross these groups.
GROUP_BYTES = 16 << 20

Piece = tuple[int, int, int, str]


def pieces_of(text: str, most: int) -> Iterator[tuple[int, int, int, str]]:
    """Cut a text into pieces of at most ``most`` bytes: size, start, end, text.

    Cuts lie between code points; an empty text is one empty piece.
    """
    data = text.encode("utf-8", "surrogatepass")
    at = start = 0
    while True:
        end = min(at + most, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end -= 1
        part = data[at:end].decode("utf-8", "surrogatepass")
        yield end - at + 1, start, start + len(part), part
        at, start = end, start + len(part)
        if at >= len(data):
            return


def pack(sizes: list[int], capacities: tuple[int, ...]) -> list[tuple[int, list[int]]]:
    """Capacity and piece numbers of each sequence, best fit with variable lengths."""
    capacities = tuple(sorted(capacities))
    left = sum(sizes)
    room: list[tuple[int, int]] = []  # of open sequences, least room first
    bins: list[tuple[int, list[int]]] = []
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size = sizes[i]
        left -= size
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, k = room.pop(at)
        else:
            free = min((c for c in capacities if c >= size),
                       key=lambda c: ((c + SEQUENCE_COST) / (size + min(c - size, left)), c))
            k = len(bins)
            bins.append((free, []))
        bins[k][1].append(i)
        if free > size:
            insort(room, (free - size, k))
    return [(next(c for c in capacities if c >= sum(sizes[i] for i in own)), own) for _, own in bins]


def _pack_batches(capacities: tuple[int, ...]) -> Callable:
    most = max(capacities) - 1
    piece = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("text", pa.string())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        sizes: list[int] = []
        held: list[dict] = []

        def packed() -> pa.RecordBatch:
            nonlocal first
            bins = pack(sizes, capacities)
            out = pa.RecordBatch.from_arrays([
                pa.array(range(first, first + len(bins)), pa.int64()), pa.array([c for c, _ in bins], pa.int32()),
                pa.array([sum(sizes[i] for i in own) for _, own in bins], pa.int32()),
                pa.array([[held[i] for i in own] for _, own in bins], pa.list_(piece))], ["sequence_id", "capacity", "used", "pieces"])
            first += len(bins)
            sizes.clear()
            held.clear()
            return out

        total = 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for size, start, end, part in pieces_of(text.as_py() or "", most):
                    sizes.append(size)
                    held.append({"doc_id": doc, "start": start, "end": end, "text": part})
                    total += size
                    if total >= GROUP_BYTES:
                        yield packed()
                        total = 0
        if sizes:
            yield packed()

    return work


def pack_documents(documents: DataFrame, capacities: tuple[int, ...] = CAPACITIES) -> DataFrame:
    """Training sequences that hold every document whole, without a shuffle.

    Returns ``sequence_id``, the permitted length ``capacity``, the ``used`` part
    of it, and ``pieces``: document id, start and end in code points, and text.
    A document longer than the largest capacity is cut into several pieces.

    Null and empty texts are empty pieces.  Repeated rows are packed as often as
    they occur; a row without an id keeps a null one.  Sequence ids are unique in
    one result, not the same from run to run.
    """
    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        _pack_batches(tuple(capacities)),
        "sequence_id bigint, capacity int, used int, pieces array<struct<doc_id: bigint, start: bigint, end: bigint, text: string>>")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(read_table(spark, sf_dir, "documents"))
