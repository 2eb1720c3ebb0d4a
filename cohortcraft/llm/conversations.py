"""Repair of damaged conversations at least cost.

A sound conversation is an optional system message and then user and assistant messages in turn, or nothing
at all. Messages may be kept, given another role or deleted, and empty messages may be inserted. Every choice
is a step through a lattice of (messages read, role written last); the cheapest way through it is the repair.

The lattice is searched by Dijkstra's algorithm from both ends at once. Where the two searches meet, all
crossings of equal cost are finished, and the one whose audit (the letters of its edits in order) comes first
is taken. Blank and repeated messages have to go, so they never enter the lattice: their deletions are written
into the audit right after the message before them, where the least audit has them.

A conversation may hold any share of all messages. Messages are sorted over all tasks by range, and each task cuts
what it holds into segments of bounded length. A segment is searched from every role it may follow to every
role it may end in; joining the segments of a conversation then takes a few additions for each. Only
the repaired text itself is written in order by one task, as a stream.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcraft.llm.words import WORD

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Messages of a conversation searched at once.
SEGMENT_MESSAGES = 256
BATCH_ROWS = 1024
#: What was written last. A conversation ends soundly after nothing or after the assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_SOUND = (NOTHING, ASSISTANT)
_KEPT = {("s", NOTHING): SYSTEM, ("a", USER): ASSISTANT, **{("u", last): USER for last in (NOTHING, SYSTEM, ASSISTANT)}}
_NEXT = {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
_TURNS = ("su", "ua", "au")


def _edits(code: str, last: int) -> Iterator[tuple[int, str, int]]:
    """(cost, letter, role written) of the edits of a message; capital codes are truncated messages."""
    kept = TRUNCATED if code.isupper() else 0
    yield DELETE, "D", last
    yield REROLE + kept, "R", _NEXT[last]
    if (code.lower(), last) in _KEPT:
        yield kept, "K", _KEPT[code.lower(), last]


@lru_cache(maxsize=1 << 16)
def cheapest_edits(codes: str, start: int, end: int) -> tuple[int, str] | None:
    """(cost, audit) of the cheapest way to edit messages so that role ``end`` is written last.

    ``codes`` has one letter per message: s, u, a or x for its role, a capital if it is truncated. ``start`` was
    written before. Of equal costs the least audit wins; None where no way leads from start to end.
    """
    n = len(codes)

    def forward(i, last):
        yield INSERT, "I", (i, _NEXT[last])
        if i < n:
            for cost, letter, role in _edits(codes[i], last):
                yield cost, letter, (i + 1, role)

    def backward(i, last):
        for before in range(4):
            if _NEXT[before] == last:
                yield INSERT, "I", (i, before)
            if i:
                for cost, letter, role in _edits(codes[i - 1], before):
                    if role == last:
                        yield cost, letter, (i - 1, before)

    # Free edits lead to the next message only. Of nodes at equal cost, those nearer to the search's own end are
    # settled first, so that a settled node has its least audit.
    labels = {(0, start): (0, "")}, {(n, end): (0, "")}
    heaps = [(0, 0, start)], [(0, -n, end)]
    settled: tuple[set, set] = set(), set()
    best = None
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best):
        side = int(heaps[1][0][0] < heaps[0][0][0])
        _, i, last = heappop(heaps[side])
        node = (abs(i), last)
        if node in settled[side]:
            continue
        settled[side].add(node)
        own, other = labels[side], labels[1 - side]
        cost, audit = own[node]
        if node in other:
            best = min(cost + other[node][0], cost + other[node][0] if best is None else best)
        for step, letter, near in (backward if side else forward)(*node):
            found = (cost + step, letter + audit if side else audit + letter)
            if near not in own or found < own[near]:
                if near not in own or found[0] < own[near][0]:
                    heappush(heaps[side], (found[0], -near[0] if side else near[0], near[1]))
                own[near] = found
                if near in other:
                    best = min(found[0] + other[near][0], found[0] + other[near][0] if best is None else best)
    if best is None:
        return None
    crossings = [(cost + labels[1][node][0], audit + labels[1][node][1]) for node, (cost, audit) in labels[0].items() if node in labels[1]]
    return min(crossings)


def _arrow_schema(fields: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string())}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in fields.split(", "))])


def _in_batches(rows: Iterator[dict], fields: str) -> Iterator[pa.RecordBatch]:
    schema = _arrow_schema(fields)
    while held := list(islice(rows, BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(held, schema)


def _first_messages(messages: DataFrame) -> DataFrame:
    """Each different (role, text) of a conversation at its first turn; a null turn comes first."""
    place = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    return messages.groupBy("conv_id", "said").agg(
        F.min(place).alias("first"), F.any_value("role").alias("role"), F.any_value("text").alias("text")).select(
        "conv_id", "said", "first.turn", "role", "text")


def _facts(messages: DataFrame, first: DataFrame) -> DataFrame:
    """One row per conversation, turn, role and text: its copies, the code of its role and its first fault."""
    copies = messages.groupBy("conv_id", "turn", "said").agg(F.count(F.lit(1)).alias("copies"))
    last = F.substring(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), -1, 1)
    initial = F.substring("role", 1, 1)
    known = first.select(
        F.col("conv_id").alias("of"), F.col("said").alias("what"), F.col("turn").alias("first_turn"), "role",
        F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
        (~F.rlike("text", F.lit(WORD))).alias("blank"), (~last.isin(".", "!", "?")).alias("truncated"))
    return copies.join(known, copies["conv_id"].eqNullSafe(known["of"]) & (copies["said"] == known["what"])).select(
        "conv_id", "turn", "role", "said", "copies", "initial", "blank", "truncated",
        F.col("turn").eqNullSafe(F.col("first_turn")).alias("first"))


_SEGMENT = ("conv_id long, seq long, blank long, duplicate long, truncated long, illegal long, roles string, turns long, "
            "first_turn long, last_turn long, dead array<long>, costs array<long>, audits array<string>")


def _segments(facts: DataFrame) -> DataFrame:
    """Stretches of conversations in order, each with its counts and its cheapest edits between all roles."""

    def closed(held: dict, number: int, begins: bool, ends: bool) -> dict:
        """The segment with its cheapest edits; a whole conversation needs only those between its two ends."""
        codes = "".join(held.pop("codes"))
        ways = [cheapest_edits(codes, a, b) if (not begins or a == NOTHING) and (not ends or b in _SOUND) else None
                for a in range(4) for b in range(4)]
        return held | {"seq": number, "costs": [w and w[0] for w in ways], "audits": [w and w[1] for w in ways]}

    def segments(rows: Iterator[dict]) -> Iterator[dict]:
        number = TaskContext.get().partitionId() << 40
        held, begins = None, False
        for row in rows:
            new = held is None or held["conv_id"] != row["conv_id"]
            if new or len(held["codes"]) == SEGMENT_MESSAGES:
                if held:
                    yield closed(held, number, begins, ends=new)
                    number += 1
                begins = new and held is not None
                held = dict(conv_id=row["conv_id"], blank=0, duplicate=0, truncated=0, illegal=0, roles="", turns=0,
                            first_turn=None, last_turn=None, dead=[0], codes=[])
            copies, role, turn = row["copies"], row["initial"], row["turn"]
            alive = row["first"] and not row["blank"]
            if row["blank"]:
                held["blank"] += copies
            else:
                held["duplicate"] += copies - alive
                held["truncated"] += alive and row["truncated"]
            if alive:
                held["codes"].append(role.upper() if row["truncated"] else role)
                held["dead"].append(0)
            held["dead"][-1] += copies - alive
            held["illegal"] += copies - 1 + bool(held["roles"] and held["roles"][-1] + role not in _TURNS)
            held["roles"] = (held["roles"] or role)[0] + role
            if turn is not None:
                held["turns"] += turn != held["last_turn"]
                held["first_turn"] = turn if held["first_turn"] is None else held["first_turn"]
                held["last_turn"] = turn
        if held:
            yield closed(held, number, begins, ends=False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _in_batches(segments(row for batch in batches for row in batch.to_pylist()), _SEGMENT)

    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("said")]
    return facts.repartitionByRange(*order).sortWithinPartitions(*order).drop("role", "said").mapInArrow(run, _SEGMENT)


class _Repair:
    """Joins the segments of a conversation, then tells the edit of each message."""

    def __init__(self, conv_id):
        self.conv_id, self.ways, self.done, self.dead = conv_id, {NOTHING: (0, "")}, [], [0]
        self.blank = self.duplicate = self.truncated = self.illegal = self.turns = 0
        self.role, self.first_turn, self.last_turn = "", None, None

    def add(self, s: dict) -> None:
        for name in ("blank", "duplicate", "truncated", "illegal", "turns"):
            setattr(self, name, getattr(self, name) + s[name])
        self.illegal += bool(self.role and self.role + s["roles"][0] not in _TURNS)
        self.role = s["roles"][-1]
        if s["first_turn"] is not None:
            self.turns -= s["first_turn"] == self.last_turn
            self.first_turn = s["first_turn"] if self.first_turn is None else self.first_turn
            self.last_turn = s["last_turn"]
        self.dead[-1] += s["dead"][0]
        self.dead += s["dead"][1:]
        found: dict[int, tuple[int, str, int]] = {}
        for a, (cost, audit) in self.ways.items():
            for b in range(4):
                if s["costs"][4 * a + b] is not None:
                    way = (cost + s["costs"][4 * a + b], audit + s["audits"][4 * a + b], a)
                    found[b] = min(way, found.get(b, way))
        came = {a for _, _, a in found.values()}
        shared = ""
        if len(came) == 1:  # all ways go on from the same one, which is thereby settled
            shared = self.ways[came.pop()][1]
            self.done.append(shared)
        self.ways = {b: (cost, audit[len(shared):]) for b, (cost, audit, _) in found.items()}

    def edits(self) -> tuple[int, str]:
        """(cost, letters) without the messages that had to go."""
        cost, rest = min(self.ways[b] for b in _SOUND if b in self.ways)
        return cost, "".join([*self.done, rest])

    def summary(self) -> dict:
        cost, letters = self.edits()
        dead = iter(self.dead)
        audit = ["D" * next(dead)]
        for letter in letters:
            audit.append(letter if letter == "I" else letter + "D" * next(dead))
        gaps = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.turns
        return dict(conv_id=self.conv_id, gaps=gaps, blank=self.blank, duplicate=self.duplicate, truncated=self.truncated,
                    illegal=self.illegal, cost=cost + DELETE * sum(self.dead), audit="".join(audit))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Repair, Iterator[tuple[str, str]]]]:
    """Each conversation's repair and its repaired (role, text) messages, which must be read before the next."""
    rows = (row for batch in batches for row in batch.to_pylist())
    row = next(rows, None)
    while row:
        repair = _Repair(row["conv_id"])
        while row and row["segment"] and row["conv_id"] == repair.conv_id:
            repair.add(row["segment"])
            row = next(rows, None)

        def messages():
            nonlocal row
            last = NOTHING
            for letter in repair.edits()[1]:
                if letter == "I":
                    last = _NEXT[last]
                    yield ("user" if last == USER else "assistant"), ""
                    continue
                if letter == "K":
                    last = _KEPT[row["role"][0], last]
                    yield row["role"], row["text"]
                elif letter == "R":
                    last = _NEXT[last]
                    yield ("user" if last == USER else "assistant"), row["text"]
                row = next(rows, None)

        yield repair, messages()


class RepairedConversations:
    """Repairs of all conversations of a table, as summaries and as messages.

    Reads conv_id, turn, role and text; other columns are ignored. Messages are taken by turn, null turns first,
    and by role and text hash within a turn; null roles and texts count as empty. Rows without a conv_id are one
    conversation. A message is blank without a word, a duplicate if its role and text came before, and truncated
    if its last visible character is none of ``.!?``; only the first fault counts.
    """

    def __init__(self, messages: DataFrame):
        text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        plain = messages.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                                text("role"), text("text")).withColumn(
            "said", F.unhex(F.sha2(F.to_json(F.struct("role", "text")), 256)))
        first = _first_messages(plain).checkpoint()
        segments = _segments(_facts(plain, first)).select("conv_id", "seq", F.struct("*").alias("segment"))
        alive = first.where(F.rlike("text", F.lit(WORD)))
        rows = segments.unionByName(alive, allowMissingColumns=True)
        self._rows = rows.repartition("conv_id").sortWithinPartitions(
            "conv_id", F.col("seq").asc_nulls_last(), F.col("turn").asc_nulls_first(), "role", "said"
        ).select("conv_id", "segment", "role", "text")

    def summaries(self, digest=None) -> DataFrame:
        """One row per conversation: conv_id, gaps, blank, duplicate, truncated, illegal, cost and audit.

        ``digest``, a function that makes hash objects such as ``hashlib.sha256``, adds column ``digest``: the hash of
        the repaired ``role:text`` messages joined by newlines.
        """
        fields = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                  "cost long, audit string, digest string")

        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for repair, messages in _conversations(batches):
                hashed, between = digest() if digest else None, ""
                for role, text in messages:
                    if hashed:
                        hashed.update(f"{between}{role}:{text}".encode())
                        between = "\n"
                yield repair.summary() | {"digest": hashed and hashed.hexdigest()}

        out = self._rows.mapInArrow(lambda batches: _in_batches(rows(batches), fields), fields)
        return out if digest else out.drop("digest")

    def messages(self) -> DataFrame:
        """The repaired messages: conv_id, position (from 0), role and text."""
        fields = "conv_id long, position long, role string, text string"

        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for repair, messages in _conversations(batches):
                for position, (role, text) in enumerate(messages):
                    yield dict(conv_id=repair.conv_id, position=position, role=role, text=text)

        return self._rows.mapInArrow(lambda batches: _in_batches(rows(batches), fields), fields)
