"""Cheapest edits that turn damaged conversations back into well-formed ones.

A well-formed conversation is empty, or an optional system turn followed by user and assistant
turns in pairs. Turns may be kept, given to another speaker, deleted or inserted, at a price. The
cheapest way is a walk through four states (what was said last), found backwards from the end.
Only the cost vectors at checkpoints are stored, about the square root of the number of turns; the
walk forward recomputes the turns between two of them and picks the edits.

Conversations can be of any length. Turns are sorted over all tasks and cut into pieces. What a
piece costs from each state to each other is found without its neighbours, so that the pieces of
one conversation only pass on four numbers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from math import inf, isqrt

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from credspark.session import store

#: A piece is closed once its texts have so many characters.
PIECE_CHARS = 8_000_000

START, SYSTEM, USER, ASSISTANT = range(4)
#: Who must speak after each state, and the states in which each kept speaker may follow.
_NEXT = (USER, USER, ASSISTANT, USER)
_KEEP = {"s": (SYSTEM, None, None, None), "u": (USER, USER, None, USER),
         "a": (None, None, ASSISTANT, None)}
_ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Cheapest way to end in each state: missing turns are inserted.
_END = (0, 4, 2, 0)
_END_EDITS = ("", "II", "I", "")

_PIECE = "part int, chunk int"
_INK = re.compile(r"[^\x20\x09-\x0D]")
_SPACE = " \t\n\v\f\r"


def _options(speaker: str, fault: str, state: int, here, later) -> Iterator[tuple[str, int, float]]:
    """Edits before or at a turn in ASCII order: letter, next state and cost to the end."""
    yield "D", state, 3 + later[state]
    yield "I", _NEXT[state], 2 + here[_NEXT[state]]
    if fault not in "bd":
        price = fault == "t"
        kept = _KEEP.get(speaker, (None,) * 4)[state]
        if kept is not None:
            yield "K", kept, price + later[kept]
        yield "R", _NEXT[state], 2 + price + later[_NEXT[state]]


def _before(speaker: str, fault: str, later) -> tuple:
    """The cost vector before a turn, given the one after it."""
    here = [inf] * 4
    for _ in range(3):  # a turn is worth at most two insertions
        here = [min(cost for _, _, cost in _options(speaker, fault, state, here, later))
                for state in range(4)]
    return tuple(here)


def cost_before(speakers: str, faults: str, end) -> tuple:
    """The cost of repairing a run of turns from each state, given the costs after it."""
    for speaker, fault in zip(reversed(speakers), reversed(faults)):
        end = _before(speaker, fault, end)
    return end


def cheapest_edits(speakers: str, faults: str, state: int = START,
                   end=_END) -> tuple[str, int]:
    """The cheapest edits of a run of turns, the ASCII-least of several, and the last state.

    ``speakers`` has the first letter of each turn's role, ``faults`` one of ``b`` (blank), ``d``
    (duplicate), ``t`` (truncated) and ``.`` (none). Edits are ``K`` (keep), ``R`` (other
    speaker), ``D`` (delete) and ``I`` (insert). Turns missing after the last one are not in them.
    """
    n = len(speakers)
    step = isqrt(n) + 1
    marks = {n: end}
    for start in reversed(range(0, n, step)):
        stop = min(start + step, n)
        marks[start] = cost_before(speakers[start:stop], faults[start:stop], marks[stop])
    edits = []
    for start in range(0, n, step):
        stop = min(start + step, n)
        costs = [marks[stop]]
        for i in reversed(range(start, stop)):
            costs.append(_before(speakers[i], faults[i], costs[-1]))
        for i in range(start, stop):
            here, later = costs[stop - i], costs[stop - i - 1]
            edit = "I"
            while edit == "I":
                edit, state = next((letter, to) for letter, to, cost in _options(
                    speakers[i], faults[i], state, here, later) if cost == here[state])
                edits.append(edit)
    return "".join(edits), state


def _apply(edits: str, turns: list[dict], state: int) -> list[dict]:
    """The turns that the edits leave."""
    rows, done = iter(turns), []
    for edit in edits:
        turn = {"role": None, "text": ""} if edit == "I" else next(rows)
        if edit == "D":
            continue
        state = _NEXT[state] if edit != "K" else _KEEP[turn["role"][:1]][state]
        done.append(turn if edit == "K" else {"role": _ROLES[state], "text": turn["text"]})
    return done


def _cut(id_type: pa.DataType, piece_turns: int):
    """Turns in order, gathered into pieces of one conversation each."""
    speech = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    schema = pa.schema([
        ("conv_id", id_type), ("part", pa.int32()), ("chunk", pa.int32()), ("cut", pa.bool_()),
        ("speakers", pa.string()), ("faults", pa.string()), ("same", pa.list_(pa.binary())),
        ("first_turn", pa.int64()), ("last_turn", pa.int64()), ("lowest", pa.int64()),
        ("numbers", pa.int64()), ("turns", speech)])

    def piece(conv_id, part: int, chunk: int, cut: bool, rows: list[tuple]) -> dict:
        seen, faults, same = set(), [], []
        for _, role, text in rows:
            own = blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
            if not _INK.search(text):
                fault = "b"
            elif own in seen:
                fault = "d"
            else:
                fault = "." if text.rstrip(_SPACE)[-1] in ".!?" else "t"
            seen.add(own)
            faults.append(fault)
            same.append(own)
        numbers = [turn for turn, _, _ in rows if turn is not None]
        return {"conv_id": conv_id, "part": part, "chunk": chunk, "cut": cut,
                "speakers": "".join(role[:1] or "-" for _, role, _ in rows),
                "faults": "".join(faults), "same": same if cut else [],
                "first_turn": rows[0][0], "last_turn": rows[-1][0],
                "lowest": min(numbers, default=None), "numbers": len(set(numbers)),
                "turns": [{"role": role, "text": text} for _, role, text in rows]}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, chunk, rows, size, own = TaskContext.get().partitionId(), 0, [], 0, None
        cut = True  # the task's first conversation may have begun in another task
        for batch in batches:
            done = []
            columns = [batch.column(i).to_pylist() for i in range(4)]
            for conv_id, turn, role, text in zip(*columns):
                full = len(rows) >= piece_turns or size >= PIECE_CHARS
                if rows and (full or conv_id != own):
                    goes_on = conv_id == own
                    done.append(piece(own, part, chunk, cut or goes_on, rows))
                    chunk, rows, size, cut = chunk + 1, [], 0, goes_on
                own = conv_id
                rows.append((turn, role, text))
                size += len(text)
            yield pa.RecordBatch.from_pylist(done, schema)
        if rows:  # and its last one may go on in the next
            yield pa.RecordBatch.from_pylist([piece(own, part, chunk, True, rows)], schema)

    return run


def _passed_on(pieces: DataFrame, id_type: str) -> DataFrame:
    """What the pieces of cut conversations need to know of each other.

    Returns ``part, chunk, later_faults, entry, after, last, split_turn, split_illegal``: faults
    with duplicates of earlier pieces, the state and cost vector at the piece's two ends, and
    whether its first turn has the number of the one before it or may not follow that one.
    """
    cut = pieces.where("cut").drop("turns")
    said = cut.select("conv_id", "part", "chunk", F.posexplode("same").alias("at", "own"))
    first = said.groupBy("conv_id", "own").agg(F.min(F.struct("part", "chunk", "at")).alias("at"))
    new = first.groupBy("at.part", "at.chunk").agg(F.collect_list("at.at").alias("new"))
    known = cut.join(new, ["part", "chunk"], "left").select(
        "conv_id", "part", "chunk", "cut", "speakers", "faults", "first_turn", "last_turn",
        "lowest", "numbers", "new")

    def price(batches):
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                new = set(row.pop("new") or ())
                row["faults"] = "".join("d" if fault != "b" and at not in new else fault
                                        for at, fault in enumerate(row["faults"]))
                ends = [tuple(0 if to == end else inf for to in range(4)) for end in range(4)]
                row["costs"] = [cost for end in ends
                                for cost in cost_before(row["speakers"], row["faults"], end)]
            yield _batch(rows, batch.schema.remove(batch.schema.get_field_index("new"))
                         .append(pa.field("costs", pa.list_(pa.float64()))))

    def backward(batches):
        own, after = object(), _END
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                row["last"] = row["conv_id"] != own
                if row["last"]:
                    own, after = row["conv_id"], _END
                row["after"] = list(map(float, after))
                costs = row.pop("costs")
                after = tuple(min(costs[4 * end + state] + after[end] for end in range(4))
                              for state in range(4))
            yield _batch(rows, batch.schema.remove(batch.schema.get_field_index("costs"))
                         .append(pa.field("last", pa.bool_()))
                         .append(pa.field("after", pa.list_(pa.float64()))))

    def lead(batches):
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                row["exits"] = [cheapest_edits(row["speakers"], row["faults"], state,
                                               row["after"])[1] for state in range(4)]
            yield _batch(rows, batch.schema.append(pa.field("exits", pa.list_(pa.int32()))))

    def forward(batches):
        own, entry, before = object(), START, None
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["conv_id"] != own:
                    own, entry, before = row["conv_id"], START, None
                rows.append({
                    "part": row["part"], "chunk": row["chunk"], "later_faults": row["faults"],
                    "entry": entry, "after": row["after"], "last": row["last"],
                    "split_turn": before is not None and row["first_turn"] is not None
                    and row["first_turn"] == before["last_turn"],
                    "split_illegal": before is not None
                    and before["speakers"][-1] + row["speakers"][0] not in _LEGAL})
                entry, before = row["exits"][entry], row
            yield _batch(rows, links)

    links = pa.schema([("part", pa.int32()), ("chunk", pa.int32()), ("later_faults", pa.string()),
                       ("entry", pa.int32()), ("after", pa.list_(pa.float64())),
                       ("last", pa.bool_()), ("split_turn", pa.bool_()),
                       ("split_illegal", pa.bool_())])
    head = (f"conv_id {id_type}, {_PIECE}, cut boolean, speakers string, faults string, "
            "first_turn long, last_turn long, lowest long, numbers long, ")
    spread = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Pieces are priced and walked in parallel. Only the four costs and the state at their ends
    # pass from one to the next, in tasks that keep nothing else.
    ended = (known.mapInArrow(price, head + "costs array<double>").repartition(spread, "conv_id")
             .sortWithinPartitions("conv_id", F.desc("part"), F.desc("chunk"))
             .mapInArrow(backward, head + "last boolean, after array<double>"))
    left = (ended.repartition(spread, "part", "chunk")
            .mapInArrow(lead, head + "last boolean, after array<double>, exits array<int>"))
    return (left.repartition(spread, "conv_id").sortWithinPartitions("conv_id", "part", "chunk")
            .mapInArrow(forward, f"{_PIECE}, later_faults string, entry int, after array<double>, "
                        "last boolean, split_turn boolean, split_illegal boolean"))


_LEGAL = ("su", "ua", "au")


def _batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema)


def repair_conversations(turns: DataFrame, piece_turns: int = 4096) -> DataFrame:
    """Repaired conversations with the edits that each needed.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. A conversation's
    turns count in order of ``turn`` (nulls first), then role and text. A null role or text is an
    empty one, and rows without a ``conv_id`` form one conversation.

    A turn is blank, or else a duplicate (an earlier turn has its role and text), or else
    truncated (it ends without ``.``, ``!`` or ``?``). Keeping a turn is free, another speaker
    costs 2, deleting 3, inserting an empty turn 2, and each truncated turn that stays 1. Blank
    and duplicate turns must go.

    Returns ``conv_id, part, chunk, cut``, counts of faults, ``cost``, ``audit`` (the edits'
    letters) and ``turns``, an array of role and text. Rows with ``cut`` may be one of several
    pieces of a conversation, in order of ``part`` and ``chunk``; a piece has at most
    ``piece_turns`` turns.
    """
    id_type = turns.schema["conv_id"].dataType
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    ordered = (rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 32))
               .sortWithinPartitions("conv_id", "turn", "role", "text"))
    arrow_id = to_arrow_type(id_type)
    head = f"conv_id {id_type.simpleString()}, {_PIECE}, cut boolean, "
    pieces = store(ordered.mapInArrow(
        _cut(arrow_id, piece_turns), head + "speakers string, faults string, same array<binary>, "
        "first_turn long, last_turn long, lowest long, numbers long, "
        "turns array<struct<role:string,text:string>>"), "conversation_pieces", spread=False)
    links = store(_passed_on(pieces, id_type.simpleString()), "conversation_links", spread=False)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _batch([mend(row) for row in batch.to_pylist()], mended)

    def mend(row: dict) -> dict:
        speakers, faults = row["speakers"], row["later_faults"] or row["faults"]
        alone = row["entry"] is None
        entry, end = (START, _END) if alone else (row["entry"], row["after"])
        edits, state = cheapest_edits(speakers, faults, entry, end)
        if alone or row["last"]:
            edits += _END_EDITS[state]
        pairs = zip(speakers, speakers[1:])
        stay = [edit for edit in edits if edit != "I"]
        return {
            "conv_id": row["conv_id"], "part": row["part"], "chunk": row["chunk"],
            "cut": row["cut"], "lowest": row["lowest"], "highest": row["last_turn"],
            "numbers": row["numbers"] - bool(row["split_turn"]),
            "blank": faults.count("b"), "duplicate": faults.count("d"),
            "truncated": faults.count("t"),
            "illegal": sum(a + b not in _LEGAL for a, b in pairs) + bool(row["split_illegal"]),
            "cost": sum({"D": 3, "I": 2, "K": 0, "R": 2}[edit] for edit in edits)
            + sum(fault == "t" and edit != "D" for fault, edit in zip(faults, stay)),
            "audit": edits, "turns": _apply(edits, row["turns"], entry)}

    counts = ["lowest", "highest", "numbers", "blank", "duplicate", "truncated", "illegal", "cost"]
    speech = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    mended = pa.schema([("conv_id", arrow_id), ("part", pa.int32()), ("chunk", pa.int32()),
                        ("cut", pa.bool_()), *[(name, pa.int64()) for name in counts],
                        ("audit", pa.string()), ("turns", speech)])
    return (pieces.drop("same", "first_turn").join(links, ["part", "chunk"], "left")
            .mapInArrow(repair, head + "".join(f"{name} long, " for name in counts)
                        + "audit string, turns array<struct<role:string,text:string>>"))


def repair_report(turns: DataFrame, conv_ids: DataFrame, piece_turns: int = 4096) -> DataFrame:
    """One row for each of ``conv_ids``, also for those without a turn in ``turns``.

    Returns ``conv_id``; ``gaps``, how many turn numbers are missing between the lowest and the
    highest; the counts ``blank, duplicate, truncated, illegal`` (neighbours that may not follow
    each other) and ``cost``; ``audit``; and ``repaired_sha256``, of the repaired turns as
    ``role:text`` lines. Without turns: zeros, an empty audit and the digest of nothing.
    """
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    text = F.when(F.size("turns") > 0, F.array_join(lines, "\n"))
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    # A conversation in one piece is digested where it is; only pieces of others must meet.
    pieces = (repair_conversations(turns, piece_turns).withColumn("text", text).drop("turns")
              .withColumn("digest", F.when(~F.col("cut"), digest))
              .withColumn("text", F.when(F.col("cut"), F.col("text"))))
    sums = ["numbers", "blank", "duplicate", "truncated", "illegal", "cost"]

    def joined(name: str, between: str) -> Column:
        parts = F.array_sort(F.collect_list(F.struct("part", "chunk", F.col(name).alias("own"))))
        return F.array_join(F.transform(parts, lambda part: part["own"]), between).alias(name)

    whole = pieces.groupBy(F.col("conv_id").alias("_id")).agg(
        F.min("lowest").alias("lowest"), F.max("highest").alias("highest"),
        *[F.sum(name).alias(name) for name in sums], joined("audit", ""), joined("text", "\n"),
        F.max("digest").alias("digest")).withColumn(
            "repaired_sha256", F.coalesce("digest", digest))
    ids = conv_ids.select("conv_id").distinct()
    found = ids.join(whole, ids["conv_id"].eqNullSafe(whole["_id"]), "left")
    return found.select(
        "conv_id",
        F.coalesce(F.col("highest") - F.col("lowest") + 1 - F.col("numbers"), F.lit(0))
        .alias("gaps"),
        *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in sums[1:]],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256))
        .alias("repaired_sha256"))
