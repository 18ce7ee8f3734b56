"""Repairs the structure of conversations at the least cost.

A sound conversation is an optional system turn and then pairs of a user and an assistant turn. A turn is
kept (K), given the role user or assistant (R), deleted (D), or an empty turn is inserted (I). Turns that
are blank, or repeat an earlier role and text, must go. Each of the four states between turns (nothing
yet, after a system, a user or an assistant turn) has its least cost.

The path through the states is found as by Hirschberg: costs from the start and costs from the end meet in
the middle of a conversation. Of the cheapest crossings, the one with the least list of edits (by ASCII) is
taken, and both halves are solved alike, so no table of all turns and states is kept.

Turns are sorted over all partitions, and a conversation is cut into pieces of a bounded number of turns.
Each piece is summed up by its costs between any two states. The pieces of a conversation are then crossed
in the same way as turns, so even a conversation with a large share of all turns is solved by many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.arrow_text import small_batches
from martforge.session import write_intermediate

RETYPE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: The state after a turn of a role, by the state before it. States: start, system, user, assistant.
AFTER = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
#: The role that may follow each state, but for a system turn at the start.
WANTED = "uuau"
ROLES = {"u": "user", "a": "assistant"}
ALLOWED_PAIRS = {"su", "ua", "au"}
#: Empty turns that lead from each state to the end of a conversation.
CLOSING = ["", "II", "I", ""]
FAULTS = ["blank", "duplicate", "truncated"]
#: Turns of one piece, as a power of two.
PIECE_BITS = 14
NEVER = 1 << 60
BLANKS = " \t\n\x0b\x0c\r"

SUMMARY = "struct<costs:array<bigint>,places:array<int>>"
ROUTE = "array<struct<piece:bigint,enter:int,leave:int,closes:boolean>>"
EDITED = "array<struct<edits:string,roles:array<struct<role:string,own:boolean>>>>"

#: Costs between states, and per state the places of these ways when sorted by their edits.
Step = tuple[Sequence[Sequence[int]], Sequence[Sequence[int]]]


def _edits_of(role: str, must_go: bool, truncated: bool) -> dict[tuple[int, int], tuple[int, str]]:
    """The cheapest edits (cost, letters) of one turn between two states, inserted turns before it included."""
    found: dict[tuple[int, int], tuple[int, str]] = {}
    for state in range(4):
        at, kept = state, TRUNCATED * truncated
        for inserted in range(3):
            ways = [(at, DELETE, "D")]
            if not must_go:
                ways.append((AFTER[at, WANTED[at]], RETYPE + kept, "R"))
                if (at, role) in AFTER:
                    ways.append((AFTER[at, role], kept, "K"))
            for end, cost, letter in ways:
                way = (INSERT * inserted + cost, "I" * inserted + letter)
                found[state, end] = min(way, found.get((state, end), way))
            at = AFTER[at, WANTED[at]]
    return found


def _step(edits: dict[tuple[int, int], tuple[int, str]]) -> Step:
    costs = [[edits[q, r][0] if (q, r) in edits else NEVER for r in range(4)] for q in range(4)]
    orders = [[sorted(edits[q, x][1] for x in range(4) if (q, x) in edits).index(edits[q, r][1]) if (q, r) in edits else 0
               for r in range(4)] for q in range(4)]
    return costs, orders


#: Edits and steps by the letter of a turn: its role (system, user, assistant, other) and whether it is sound, must go or is truncated.
LETTERS = "ABCDEFGHIJKL"
EDITS = {letter: _edits_of("sua?"[i // 3], i % 3 == 1, i % 3 == 2) for i, letter in enumerate(LETTERS)}
STEPS = {letter: _step(edits) for letter, edits in EDITS.items()}


def forward(steps: Sequence[Step], start: int) -> tuple[list[int], list[int]]:
    """The least cost of each state after ``steps``, and the states' places when sorted by their edits."""
    cost, place = [NEVER] * 4, [0] * 4
    cost[start] = 0
    for costs, orders in steps:
        best = [min((cost[q] + costs[q][r], place[q], orders[q][r]) for q in range(4)) for r in range(4)]
        cost = [min(b[0], NEVER) for b in best]
        ways = sorted({b[1:] for b in best})
        place = [ways.index(b[1:]) for b in best]
    return cost, place


def backward(steps: Sequence[Step], end: int) -> list[int]:
    """The least cost from each state to ``end``."""
    cost = [NEVER] * 4
    cost[end] = 0
    for costs, _ in reversed(steps):
        cost = [min(costs[q][r] + cost[r] for r in range(4)) for q in range(4)]
    return cost


def crossings(steps: Sequence[Step], start: int, end: int) -> list[int]:
    """The state after each step on the cheapest way from ``start`` to ``end``."""
    if len(steps) == 1:
        return [end]
    middle = len(steps) // 2
    left, right = steps[:middle], steps[middle:]
    (before, place), after = forward(left, start), backward(right, end)
    state = min(range(4), key=lambda q: (before[q] + after[q], place[q]))
    return crossings(left, start, state) + crossings(right, state, end)


def turn_edits(turns: str, start: int, end: int, closes: bool) -> list[dict]:
    """For the letters of a piece's turns, the ``edits`` of each and the ``roles`` of the turns in its place
    (null for its own role). With ``closes``, the last turn's edits complete the conversation."""
    found, at = [], start
    for i, (turn, state) in enumerate(zip(turns, crossings([STEPS[t] for t in turns], start, end))):
        edits = EDITS[turn][at, state][1] + (CLOSING[end] if closes and i == len(turns) - 1 else "")
        roles = []
        for edit in edits:
            if edit != "D":
                role = "sua?"[LETTERS.index(turn) // 3] if edit == "K" else WANTED[at]
                roles.append({"role": None if edit == "K" else ROLES[role], "own": edit != "I"})
                at = AFTER[at, role]
        found.append({"edits": edits, "roles": roles})
        at = state
    return found


def _summary(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """A piece's least costs from each state to each, and the places of these ways by their edits."""
    for pieces in small_batches(batches):
        known = {}
        for turns in set(pieces.to_pylist()):
            ways = [forward([STEPS[t] for t in turns], start) for start in range(4)]
            known[turns] = {"costs": [c for cost, _ in ways for c in cost], "places": [p for _, place in ways for p in place]}
        yield pa.array([known[p] for p in pieces.to_pylist()], pa.struct([("costs", pa.list_(pa.int64())), ("places", pa.list_(pa.int32()))]))


def _route(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The states between the pieces of each conversation."""
    kind = pa.struct([("piece", pa.int64()), ("enter", pa.int32()), ("leave", pa.int32()), ("closes", pa.bool_())])
    quarters = lambda x: [x[i:i + 4] for i in range(0, 16, 4)]
    closing = ([[INSERT * len(c), *[NEVER] * 3] for c in CLOSING], [[0] * 4] * 4)
    for conversations in small_batches(batches):
        found = []
        for pieces in conversations.to_pylist():
            steps = [(quarters(p["summary"]["costs"]), quarters(p["summary"]["places"])) for p in pieces]
            states = [0, *crossings([*steps, closing], 0, 0)[:-1]]
            found.append([{"piece": p["piece"], "enter": a, "leave": b, "closes": p is pieces[-1]}
                          for p, a, b in zip(pieces, states, states[1:])])
        yield pa.array(found, pa.list_(kind))


def _edited(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    kind = pa.struct([("edits", pa.string()), ("roles", pa.list_(pa.struct([("role", pa.string()), ("own", pa.bool_())])))])
    for batch in small_batches(batches):
        pieces = list(zip(*(column.to_pylist() for column in batch)))
        known = {piece: turn_edits(*piece) for piece in set(pieces)}
        yield pa.array([known[p] for p in pieces], pa.list_(kind))


def _with_faults(turns: DataFrame) -> DataFrame:
    """``turns`` with the first ``fault`` of each, or null."""
    prints = {"print_1": F.xxhash64("role", "text"), "print_2": F.xxhash64("text", F.lit(1), "role")}
    turns = turns.withColumns({**prints, "last": F.substring(F.rtrim("text", F.lit(BLANKS)), -1, 1)})
    said = turns.groupBy("conv", *prints).agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1")
    said = said.select(F.col("conv").alias("conv_"), *[F.col(p).alias(f"{p}_") for p in prints], "first")
    same = F.col("conv").eqNullSafe(F.col("conv_")) & (F.col("print_1") == F.col("print_1_")) & (F.col("print_2") == F.col("print_2_"))
    fault = (F.when(F.col("last") == "", FAULTS[0]).when(F.col("at") > F.col("first"), FAULTS[1])
             .when(~F.col("last").isin(*".!?"), FAULTS[2]))
    return turns.join(said, same, "left").select("conv", "turn", "role", "text", "at", fault.alias("fault"))


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row per turn: the four columns as conv, turn, role and text, ``at`` (numbers that rise through each
    conversation), ``fault`` (blank, duplicate or truncated: without ``.``, ``!`` or ``?`` at its end; else null),
    ``edits`` (letters, inserted turns in their place) and ``repaired``, the turns (role, text) that replace it.

    Turns are taken by their number, nulls first, then by role and text. Null roles and texts count as empty, and
    turns without a conversation as one conversation. Other columns are ignored.
    """
    keys = ["conv", "turn", "role", "text"]
    turns = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
                         *[F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((role_col, "role"), (text_col, "text"))])
    turns = write_intermediate(turns.repartitionByRange(*keys).sortWithinPartitions(*keys)
                               .withColumn("at", F.monotonically_increasing_id()), "turns")
    turns = write_intermediate(_with_faults(turns), "faults")
    role = F.coalesce(F.array_position(F.array(*map(F.lit, "sua")), F.substring("role", 1, 1)), F.lit(0))
    kind = F.when(F.col("fault").isNull(), 0).when(F.col("fault") == "truncated", 2).otherwise(1)
    letter = F.substring(F.lit(LETTERS), (3 * F.when(role == 0, 3).otherwise(role - 1) + kind + 1).cast("int"), F.lit(1))
    pieces = (turns.groupBy("conv", F.call_function("shiftright", "at", F.lit(PIECE_BITS)).alias("piece"))
              .agg(F.min("at").alias("first"), F.array_sort(F.collect_list(F.struct("at", letter.alias("letter")))).alias("turns")))
    pieces = write_intermediate(pieces.select("conv", "piece", "first", F.array_join("turns.letter", "").alias("turns")), "pieces")
    states = (pieces.select("conv", F.struct("piece", F.arrow_udf(_summary, SUMMARY)("turns").alias("summary")).alias("piece"))
              .groupBy("conv").agg(F.array_sort(F.collect_list("piece"), lambda a, b: (a["piece"] - b["piece"]).cast("int")).alias("pieces"))
              .select(F.col("conv").alias("conv_"), F.inline(F.arrow_udf(_route, ROUTE)("pieces"))).withColumnRenamed("piece", "piece_"))
    edited = (pieces.join(states, F.col("conv").eqNullSafe(F.col("conv_")) & (F.col("piece") == F.col("piece_")))
              .select("first", F.posexplode(F.arrow_udf(_edited, EDITED)("turns", "enter", "leave", "closes")).alias("i", "turn"))
              .select((F.col("first") + F.col("i")).alias("at"), "turn.*"))
    repaired = F.transform("roles", lambda r: F.struct(F.coalesce(r["role"], "role").alias("role"),
                                                       F.when(r["own"], F.col("text")).otherwise("").alias("text")))
    return turns.join(edited, "at").select("conv", "turn", "role", "text", "at", "fault", "edits", repaired.alias("repaired"))


class _Report:
    """What is counted while the turns of one conversation pass by."""

    def __init__(self, conv):
        self.conv, self.edits, self.digest, self.faults = conv, [], hashlib.sha256(), dict.fromkeys(FAULTS, 0)
        self.first = self.last = self.initial = None
        self.numbers = self.illegal = self.cost = self.repaired = 0

    def add(self, turn: int | None, role: str, fault: str | None, edits: str, repaired: list[dict]) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last, self.numbers = (turn if self.first is None else self.first), turn, self.numbers + 1
        self.illegal += self.initial is not None and self.initial + role[:1] not in ALLOWED_PAIRS
        self.initial = role[:1]
        if fault:
            self.faults[fault] += 1
        self.edits.append(edits)
        self.cost += RETYPE * edits.count("R") + DELETE * edits.count("D") + INSERT * edits.count("I")
        self.cost += TRUNCATED * (fault == "truncated" and "D" not in edits)
        for new in repaired:
            self.digest.update(f"{chr(10) if self.repaired else ''}{new['role']}:{new['text']}".encode())
            self.repaired += 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return (self.conv, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.edits), self.digest.hexdigest())


def repair_reports(repaired: DataFrame, conversations: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """One row per distinct conversation of ``conversations`` (column ``conv_col``): the turn numbers missing in
    between (``gaps``), the turns with each fault, neighbours in an ``illegal`` order, the ``cost`` and letters
    (``audit``) of all edits, and a digest of the repaired turns. Conversations without turns have zeros.

    Turns stream by in order, so no conversation has to fit in memory.
    """
    counts = ["gaps", *FAULTS, "illegal", "cost"]
    names = ["conv", *counts, "audit", "repaired_sha256"]
    conv_type = repaired.schema["conv"].dataType.simpleString()

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in small_batches(batches):
            done = []
            for conv, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if current is None or current.conv != conv:
                    done += [current.row()] if current else []
                    current = _Report(conv)
                current.add(*turn)
            yield from as_batch(done, batch.schema.field(0).type)
        if current:
            yield from as_batch([current.row()], batch.schema.field(0).type)

    def as_batch(rows: list[tuple], conv: pa.DataType) -> list[pa.RecordBatch]:
        kinds = [conv, *[pa.int64()] * len(counts), pa.string(), pa.string()]
        return [pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)] if rows else []

    schema = f"conv {conv_type}, {', '.join(f'{c} bigint' for c in counts)}, audit string, repaired_sha256 string"
    found = (repaired.select("conv", "turn", "role", "fault", "edits", "repaired", "at").repartition("conv").sortWithinPartitions("at")
             .drop("at").mapInArrow(reports, schema))
    every = conversations.select(F.col(conv_col).alias("conv_")).distinct()
    given = lambda name, other: F.coalesce(name, F.lit(other)).alias(name)
    return every.join(found, F.col("conv").eqNullSafe(F.col("conv_")), "left").select(
        F.col("conv_").alias(conv_col), *[given(c, 0) for c in counts], given("audit", ""),
        given("repaired_sha256", hashlib.sha256().hexdigest()))
