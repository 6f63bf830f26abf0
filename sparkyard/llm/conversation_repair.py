"""Cheapest repairs of conversations whose turns are damaged, by a parallel Viterbi search.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Turns can be kept, given another role, deleted or inserted; blank and repeated
turns must go. The search runs over four states (nothing yet, after a system, user or assistant
turn) and needs, before each turn, the cost from each state to the conversation's end.

Conversations are cut into chunks that are searched at the same time, each from a speculative
cost vector at its end. A few turns further on, the vectors of a wrong and a right start mostly
differ only by a constant, and then both lead to the same edits. So a fix-up pass walks from each
conversation's last chunk to its first and reruns a chunk only until its vector agrees, up to a
constant, with the speculative one. With the right vectors all chunks are traced at the same time,
from each state that their start can have, and a last pass picks the trace that fits the chunk
before. The two passes over whole conversations read one letter per turn, or four states per chunk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparkyard.session import job_dir

DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
CHUNK_TURNS = 1000
CHUNK_CHARS = 4_000_000
BATCH_ROWS = 32
SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")

Vector = tuple[float, ...]  # cost to the end from each state, less the lowest of them
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
ADDED = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
KEPT = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER},
        "a": {USER: ASSISTANT}}
ROLE_OF = {USER: "user", ASSISTANT: "assistant"}
NEVER = float("inf")


def with_inserts(costs: list[float]) -> list[float]:
    """Costs before a turn if turns may also be inserted there."""
    for _ in STATES:
        costs = [min(cost, INSERT_COST + costs[ADDED[state]]) for state, cost in enumerate(costs)]
    return costs


def turn_code(role: str, fault: str) -> str:
    """What the search needs to know of a turn: a letter for its role, a capital if it is cut off.

    ``-`` stands for a turn that must go.
    """
    letter = role[:1] if role[:1] in KEPT else "x"
    return "-" if fault in ("blank", "duplicate") else letter.upper() if fault else letter


def edits_of_turn(code: str, state: int) -> Iterator[tuple[str, float, int]]:
    """Edits that use up a turn, in the order of their initials: (initial, cost, next state)."""
    yield "D", DELETE_COST, state
    if code != "-":
        cost = TRUNCATED_COST if code.isupper() else 0
        if state in KEPT.get(code.lower(), {}):
            yield "K", cost, KEPT[code.lower()][state]
        yield "R", cost + REROLE_COST, ADDED[state]


@cache
def costs_before(code: str, after: Vector) -> list[float]:
    """Cost to the end from each state before a turn."""
    return with_inserts([min(cost + after[to] for _, cost, to in edits_of_turn(code, state))
                         for state in STATES])


@cache
def step_back(code: str, after: Vector) -> Vector:
    costs = costs_before(code, after)
    return tuple(cost - min(costs) for cost in costs)


@cache
def least_edits(code: str, after: Vector, state: int) -> tuple[str, int]:
    """The cheapest edits up to and with a turn, ties to the least initials, and the next state."""
    before, inserted = costs_before(code, after), ""
    while True:
        moves = [*edits_of_turn(code, state), ("I", INSERT_COST, None)]
        for initial, cost, to in sorted(moves, key=lambda move: move[0]):
            if initial == "I" and cost + before[ADDED[state]] == before[state]:
                inserted, state = inserted + "I", ADDED[state]
                break
            if initial != "I" and cost + after[to] == before[state]:
                return inserted + initial, to


#: Costs at a conversation's end: an open pair still needs its second turn.
AT_END: Vector = tuple(with_inserts([0, NEVER, NEVER, 0]))
LAST_INSERTS = {NOTHING: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}


def search_back(codes: str, end: Vector) -> Vector:
    """The cost vector before a chunk, from the one after it."""
    for code in reversed(codes):
        end = step_back(code, end)
    return end


def fixed_up(codes: str, guessed_start: Vector, end: Vector) -> Vector:
    """As ``search_back``, but stop where the vector meets the speculative one."""
    guess = AT_END
    for code in reversed(codes):
        if end == guess:
            return guessed_start
        guess, end = step_back(code, guess), step_back(code, end)
    return end


def trace(codes: str, end: Vector, state: int) -> tuple[str, int]:
    """A chunk's edits and last state if it is entered in ``state``."""
    after = [end]
    for code in reversed(codes[1:]):
        after.append(step_back(code, after[-1]))
    edits = []
    for code, vector in zip(codes, reversed(after), strict=True):
        done, state = least_edits(code, vector, state)
        edits.append(done)
    return "".join(edits), state


def find_faults(turns: DataFrame) -> DataFrame:
    """Different turns with their number of ``copies`` and the first fault of the first copy.

    Repeated rows shrink to one before they are moved, and so does each side that looks up where
    a text was said first.
    """
    named = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    rows = named.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    place = F.coalesce("turn", F.lit(-1 << 63))  # turns without a number come first
    first = rows.groupBy("conv_id", "role", "text").agg(
        F.min(place).alias("first"), F.count("*").alias("places")).where("places > 1")
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"f.{c}")) for c in ("conv_id", "role", "text")]
    last = F.substring(F.rtrim("r.text", F.lit(SPACE)), -1, 1)
    fault = (F.when(last == "", "blank").when(place > F.col("first"), "duplicate")
             .when(~last.isin(*SENTENCE_ENDS), "truncated").otherwise(""))
    return rows.alias("r").join(first.alias("f"), same, "left").select(
        "r.*", fault.alias("fault"))


def map_rows(rows: DataFrame, schema: str,
             work: Callable[[Iterator[dict]], Iterator[dict]]) -> DataFrame:
    """Stream each task's rows through ``work``, some at a time."""
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = work(row for batch in batches for start in range(0, batch.num_rows, BATCH_ROWS)
                       for row in batch.slice(start, BATCH_ROWS).to_pylist())
        while some := list(islice(results, BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(some, schema=fields)

    return rows.mapInArrow(run, schema)


def cut_chunks(rows: DataFrame, chunk_turns: int) -> DataFrame:
    """Chunks of successive turns of one conversation, in order of ``chunk``.

    Turns are sorted over all tasks, so a conversation of any size spreads over many.
    """

    def chunks(rows: Iterator[dict]) -> Iterator[dict]:
        number = TaskContext.get().partitionId() << 33
        held, size, conversation = [], 0, None

        def chunk() -> dict:
            codes = "".join(turn_code(turn["role"], turn["fault"]) for turn in held)
            return {"conv_id": conversation, "chunk": number, "codes": codes, "turns": held,
                    "start": list(map(float, search_back(codes, AT_END)))}

        for row in rows:
            for copy in range(row["copies"]):
                if held and (row["conv_id"] != conversation or len(held) == chunk_turns
                             or size > CHUNK_CHARS):
                    yield chunk()
                    held, size, number = [], 0, number + 1
                conversation = row["conv_id"]
                fault = row["fault"] if copy == 0 or row["fault"] == "blank" else "duplicate"
                held.append({"turn": row["turn"], "role": row["role"], "text": row["text"],
                             "fault": fault})
                size += len(row["text"])
        if held:
            yield chunk()

    order = ["conv_id", "turn", "role"]
    spread = rows.repartitionByRange(*order, F.substring("text", 1, 32))
    return map_rows(spread.sortWithinPartitions(*order, "text"), f"conv_id {key_type(rows)}, "
                    "chunk long, codes string, turns array<struct<turn: long, role: string, "
                    "text: string, fault: string>>, start array<double>", chunks)


def key_type(rows: DataFrame) -> str:
    """The type of the conversations' ids."""
    return rows.schema["conv_id"].dataType.simpleString()


def per_conversation(chunks: DataFrame, order: Column, schema: str,
                     work: Callable[[Iterator[dict]], Iterator[dict]]) -> DataFrame:
    """Stream each conversation's chunks in order through ``work``."""

    def conversations(rows: Iterator[dict]) -> Iterator[dict]:
        for _, conversation in groupby(rows, key=lambda row: row["conv_id"]):
            yield from work(conversation)

    spread = chunks.repartition("conv_id").sortWithinPartitions("conv_id", order)
    return map_rows(spread, schema, conversations)


def fix_up(chunks: Iterator[dict]) -> Iterator[dict]:
    """The right cost vector at each chunk's end, from the last chunk to the first."""
    end = AT_END
    for row in chunks:
        yield {"chunk": row["chunk"], "end": list(map(float, end))}
        end = fixed_up(row["codes"], tuple(row["start"]), end)


def stitch(chunks: Iterator[dict]) -> Iterator[dict]:
    """The state in which each chunk is entered, from the first chunk to the last."""
    state = NOTHING
    for row in chunks:
        yield {"chunk": row["chunk"], "entered": state}
        state = row["exits"][state]


def trace_chunks(chunks: DataFrame) -> DataFrame:
    """Edits and last state of each chunk for each state that it can be entered in."""

    def traces(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            edits, exits = zip(*(trace(row["codes"], tuple(row["end"]), s) for s in STATES),
                               strict=True)
            yield {"conv_id": row["conv_id"], "chunk": row["chunk"], "edits": edits, "exits": exits}

    return map_rows(chunks, f"conv_id {key_type(chunks)}, chunk long, edits array<string>, "
                    "exits array<int>", traces)


def repair_conversations(turns: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """The cheapest edits of every conversation, chunk by chunk.

    ``turns`` has ``conv_id`` (a long or a string), ``turn``, ``role`` and ``text``; other columns
    are not read. Turns are taken in order of their number, those without one first, ties by role
    and text. A null role or text counts as empty, a null id as a conversation of its own.

    Returns ``conv_id``, ``chunk`` (in order within a conversation), ``turns`` (with the first
    ``fault`` of each: blank, duplicate, truncated or none), ``entered`` (the state before the
    chunk) and ``edits``: initials of Delete, Insert, Keep and Rerole in order, of equally cheap
    ones the least. Inserts after the last turn are left to ``repaired_turns``. An empty table
    gives an empty result.
    """
    path = job_dir(turns.sparkSession, "conversation-chunks")
    cut_chunks(find_faults(turns), chunk_turns).write.parquet(path)
    chunks = turns.sparkSession.read.parquet(path)
    ends = per_conversation(chunks.select("conv_id", "chunk", "codes", "start"),
                            F.desc("chunk"), "chunk long, end array<double>", fix_up)
    traced_path = job_dir(turns.sparkSession, "conversation-traces")
    trace_chunks(chunks.select("conv_id", "chunk", "codes").join(ends, "chunk")).write.parquet(
        traced_path)
    traced = turns.sparkSession.read.parquet(traced_path)
    entered = per_conversation(traced.select("conv_id", "chunk", "exits"), F.asc("chunk"),
                               "chunk long, entered int", stitch)
    return chunks.select("conv_id", "chunk", "turns").join(
        traced.select("chunk", "edits", "exits"), "chunk").join(entered, "chunk").select(
        "conv_id", "chunk", "turns", "entered", F.get("edits", "entered").alias("edits"),
        F.get("exits", "entered").alias("left"))


def repaired_turns(turns: list[dict], state: int, edits: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn that the edits leave or add."""
    waiting = iter(turns)
    for edit in edits:
        turn = {"role": "", "text": ""} if edit == "I" else next(waiting)
        if edit == "K":
            state = KEPT[turn["role"][0]][state]
            yield turn["role"], turn["text"]
        elif edit != "D":
            state = ADDED[state]
            yield ROLE_OF[state], turn["text"]


def summarise(chunks: Iterator[dict]) -> Iterator[dict]:
    """One conversation's faults, edits, cost and the hash of its repaired turns."""
    counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
    numbers, first, last = 0, None, None  # different turn numbers, the lowest and the highest
    audit, digest, gap, initial = [], hashlib.sha256(), b"", None

    def add(turns: list[dict], state: int, edits: str) -> None:
        nonlocal gap
        audit.append(edits)
        counts["cost"] += (edits.count("D") * DELETE_COST + edits.count("I") * INSERT_COST
                           + edits.count("R") * REROLE_COST)
        for role, text in repaired_turns(turns, state, edits):
            digest.update(gap + f"{role}:{text}".encode())
            gap = b"\n"

    for row in chunks:
        for turn, edit in zip(row["turns"], row["edits"].replace("I", ""), strict=True):
            if turn["fault"]:
                counts[turn["fault"]] += 1
            if turn["fault"] == "truncated" and edit != "D":
                counts["cost"] += TRUNCATED_COST
            if initial is not None:
                counts["illegal"] += initial + turn["role"][:1] not in ("su", "ua", "au")
            initial = turn["role"][:1]
            if turn["turn"] is not None and turn["turn"] != last:
                first = turn["turn"] if first is None else first
                numbers, last = numbers + 1, turn["turn"]
        add(row["turns"], row["entered"], row["edits"])
        left = row["left"]
    add([], left, LAST_INSERTS[left])
    yield {"conv_id": row["conv_id"], "gaps": 0 if first is None else last - first + 1 - numbers,
           **counts, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}


def repair_report(turns: DataFrame, conversations: DataFrame | None = None,
                  chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and a hash of the result.

    ``gaps`` counts turn numbers that are missing between the lowest and the highest, ``illegal``
    the neighbouring turns whose roles can't follow one another. ``conversations`` may list ids
    (``conv_id``) to report even if they have no turns; they get zeros and the hash of nothing.

    One conversation's text passes through one task in order, as its hash can't be computed in
    parts; the task holds one chunk of it at a time.
    """
    report = per_conversation(
        repair_conversations(turns, chunk_turns), F.asc("chunk"),
        f"conv_id {key_type(turns)}, gaps long, blank long, duplicate long, truncated long, illegal long, "
        "cost long, audit string, repaired_sha256 string", summarise)
    if conversations is None:
        return report
    nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    ids = conversations.select(F.col("conv_id").alias("listed")).distinct()
    return ids.join(report, F.col("listed").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("listed").alias("conv_id"),
        *(F.coalesce(c, F.lit(nothing.get(c, 0))).alias(c) for c in report.columns[1:]))
