"""Repair the structure of conversations, with an audit of every edit.

A well-formed conversation is empty, or has an optional system turn and then user and
assistant turns in pairs.  Each turn is kept, given another role or deleted, and empty
turns may be inserted.  A dynamic program over the turns finds the cheapest edits; of
equally cheap audits, the first in ASCII order.

The audits of all states are persistent: an edit is a node that links to the edit
before it, so audits share their beginnings and a step costs the same however long they
are.  A node also links to an ancestor further up, in the pattern of skew-binary
numbers, and holds a rolling hash of its audit.  Two audits are compared by searching
their longest common beginning over these links; letters then confirm what the hashes
said.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.session import materialize

SPACE = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What a turn costs that stays although its text breaks off.
TRUNCATED = 3
ROLES = {"u": "user", "a": "assistant"}

_MODULUS = (1 << 61) - 1
_BASE = 1_000_003
_ROWS = 10_000


class Edit:
    """The last edit of an audit; ``before`` leads to the others."""

    __slots__ = ("before", "far", "letter", "length", "hash")

    def __init__(self, before: Edit | None, letter: str):
        self.before, self.letter = before or self, letter
        self.far, self.length, self.hash = self, 0, 0
        if before:
            self.length = before.length + 1
            self.hash = (before.hash * _BASE + ord(letter)) % _MODULUS
            even = before.length - before.far.length == before.far.length - before.far.far.length
            self.far = before.far.far if even and before.length else before

    def up_to(self, length: int) -> Edit:
        """The beginning of this audit that has ``length`` edits."""
        at = self
        while at.length > length:
            at = at.far if at.far.length >= length else at.before
        return at

    def __str__(self) -> str:
        letters, at = [], self
        while at.length:
            letters.append(at.letter)
            at = at.before
        return "".join(reversed(letters))


def _alike(a: Edit, b: Edit) -> bool:
    """Whether two audits of one length are equal, letter by letter down to where they join."""
    while a is not b and a.length:
        if a.letter != b.letter:
            return False
        a, b = a.before, b.before
    return True


def precedes(a: Edit, b: Edit) -> bool:
    """Whether audit ``a`` comes before ``b`` in ASCII order."""
    length = min(a.length, b.length)
    x, y = a.up_to(length), b.up_to(length)
    if x.hash == y.hash:
        return a.length < b.length if _alike(x, y) else str(a) < str(b)
    while x.before.hash != y.before.hash:
        x, y = (x.far, y.far) if x.far.hash != y.far.hash else (x.before, y.before)
    return x.letter < y.letter if x.letter != y.letter and _alike(x.before, y.before) else str(a) < str(b)


#: States by the role that came last: none, system, user, assistant.
_AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}


class Audit:
    """The cheapest audit that leads to each state, turn by turn."""

    def __init__(self) -> None:
        self.best: dict[str, tuple[int, Edit]] = {}
        self._offer(self.best, "", 0, Edit(None, ""))
        self._insert()

    @staticmethod
    def _offer(states: dict[str, tuple[int, Edit]], state: str, cost: int, edit: Edit) -> None:
        held = states.get(state)
        if held is None or cost < held[0] or (cost == held[0] and precedes(edit, held[1])):
            states[state] = cost, edit

    def _insert(self) -> None:
        """Try an inserted turn after each state; two in a row can help, three can't."""
        for role, states in (("u", ("", "s", "a")), ("a", ("u",))):
            for state in states:
                if state in self.best:
                    cost, edit = self.best[state]
                    self._offer(self.best, role, cost + COST[INSERT], Edit(edit, INSERT))

    def add(self, initial: str, useless: bool, truncated: bool) -> None:
        """Take the next turn: its role's first letter, and what is wrong with its text."""
        states: dict[str, tuple[int, Edit]] = {}
        for state, (cost, edit) in self.best.items():
            self._offer(states, state, cost + COST[DELETE], Edit(edit, DELETE))
            if useless:
                continue
            for role in _AFTER[state]:
                extra = TRUNCATED if truncated else 0
                if role == initial:
                    self._offer(states, role, cost + COST[KEEP] + extra, Edit(edit, KEEP))
                elif role != "s":
                    self._offer(states, role, cost + COST[REROLE] + extra, Edit(edit, REROLE))
        self.best = states
        self._insert()

    def cheapest(self) -> tuple[int, str]:
        end: dict[str, tuple[int, Edit]] = {}
        for state in ("", "a"):
            if state in self.best:
                self._offer(end, "", *self.best[state])
        cost, edit = end[""]
        return cost, str(edit)


_REPORT = "conv_id bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Audit sorted conversations: id, first letter of the role, blank, truncated, digest."""
    conv, audit, counts, seen, last, rows = None, None, [0] * 4, set(), None, []

    def written() -> pa.RecordBatch:
        types = [pa.int64()] * 6 + [pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                          [c.split()[0] for c in _REPORT.split(", ")])

    for batch in batches:
        for own, initial, blank, truncated, digest in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if audit is None or own != conv:
                if audit:
                    rows.append((conv, *counts, *audit.cheapest()))
                conv, audit, counts, seen, last = own, Audit(), [0] * 4, set(), None
                if len(rows) >= _ROWS:
                    yield written()
                    rows.clear()
            duplicate = not blank and digest in seen
            truncated = truncated and not blank and not duplicate
            seen.add(digest)
            illegal = last is not None and last + initial not in ("su", "ua", "au")
            counts = [n + more for n, more in zip(counts, (blank, duplicate, truncated, illegal), strict=True)]
            audit.add(initial, blank or duplicate, truncated)
            last = initial
    if audit:
        rows.append((conv, *counts, *audit.cheapest()))
    if rows:
        yield written()


def _plain(turns: DataFrame) -> DataFrame:
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return (turns.where("conv_id is not null")
            .select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", role.alias("role"), text.alias("text")))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``): its faults and repair.

    - ``gaps``: turn numbers missing between the smallest and the largest.
    - ``blank``, ``duplicate``, ``truncated``: turns by their first fault: no text; role
      and text of an earlier turn; a text that doesn't end in a full stop, exclamation
      mark or question mark.
    - ``illegal``: neighbours that can't follow each other in a well-formed conversation.
    - ``cost``, ``audit``: the cheapest edits, one letter each: K keeps a turn, R gives it
      the role due at its place, D deletes it (a must for blank and duplicate ones) and I
      inserts an empty turn.

    Turns go by number, null first; those with one number by role and text.  A null role
    or text is an empty one.  Rows without a ``conv_id`` are left out.  A conversation's
    texts are never held together; its turns take some hundred bytes each.
    """
    plain = _plain(turns)
    trimmed = F.rtrim("text", F.lit(SPACE))
    marked = (plain.withColumn("blank", trimmed == "").withColumn("open", ~F.right(trimmed, F.lit(1)).isin(*".!?"))
              .withColumn("digest", F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))))
    reports = (marked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
               .select("conv_id", F.left("role", F.lit(1)).alias("initial"), "blank", "open", "digest").mapInArrow(_audit, _REPORT))
    gaps = plain.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint").alias("gaps"))
    return gaps.join(reports, "conv_id")


_TURN = "conv_id bigint, position bigint, edit string, role string, text string"


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry out each conversation's audit, which comes in a row ahead of its turns."""
    rows: list[tuple] = []
    conv, audit, at, last, place = None, "", 0, "", 0

    def put(edit: str, role: str, text: str) -> None:
        nonlocal last, place
        place += 1
        rows.append((conv, place, edit, role, text))
        last = role[:1]

    def due() -> str:
        return ROLES["a" if last == "u" else "u"]

    def inserted() -> None:
        nonlocal at
        while audit[at:at + 1] == INSERT:
            put(INSERT, due(), "")
            at += 1

    def written() -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                          [c.split()[0] for c in _TURN.split(", ")])

    for batch in batches:
        for own, edits, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if edits is not None:
                conv, audit, at, last, place = own, edits, 0, "", 0
            else:
                edit = audit[at]
                at += 1
                if edit != DELETE:
                    put(edit, role if edit == KEEP else due(), text)
            inserted()
        if rows:
            yield written()
            rows.clear()


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of all conversations after the edits of ``audits``, as audited from ``turns``.

    Returns ``conv_id``, ``position`` from 1, ``edit`` (K, R or I), ``role`` and ``text``.  The
    turns of a conversation lie together and in order.  One without any turn left has
    no row.
    """
    rows = _plain(turns).select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "role", "text")
    heads = audits.select("conv_id", "audit", F.lit(None).cast("bigint").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"))
    return (heads.unionByName(rows).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "text")
            .select("conv_id", "audit", "role", "text").mapInArrow(_apply, _TURN))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Audit and repair: the report per conversation, and the turns that result."""
    audits = materialize(audit_conversations(turns), "audits")
    return audits, repaired_turns(turns, audits)
