"""Repairing the turn structure of conversations at the least cost of edits.

A sound conversation is an optional system turn and then user and assistant turns in
pairs. Each turn of a damaged one is kept, given the other speaker, or deleted, and
empty turns may be inserted. The cheapest edits are found by dynamic programming from
the last turn to the first: for each of four states (nothing yet, after the system,
after the user, after the assistant) the cost of finishing from there.

The turns are sorted by conversation and time over all tasks and cut into chunks, so
that a conversation of any length is spread out. Chunks that aren't the last of their
conversation begin from speculative costs. Then passes of fix-up give each chunk the
costs found by the chunk after it, and run again from its end until the new costs
differ from the earlier ones by a constant only: from there on, the same edits are
best. When no chunk's costs change any more, they are right everywhere, and the edits
are traced forwards. Of equally cheap edits, the first by letter is taken each time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.staging import Staging, broadcast_ids
from tripflow.llm.text_statistics import WHITE_SPACE
from tripflow.operators.sizing import broadcast_if_small

CHUNK_TURNS = 4096
CHUNK_CHARS = 4_000_000

DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
SPEAKERS = {"s": 1, "u": 2, "a": 3}
# The state after a further turn of the user or the assistant, from each state.
FOLLOWING = (2, 2, 3, 2)
NAMES = {2: "user", 3: "assistant"}
TRUNCATED, BLANK, DUPLICATE = 1, 2, 3
# Costs of finishing after the last turn: a conversation ends after the assistant.
FINISHED = (0, 2 * INSERT_COST, INSERT_COST, 0)

Costs = tuple[int, ...]


def turn_code(role: str, text: str) -> int:
    """The speaker, and four times the turn's fault: truncated, blank or none."""
    words = text.rstrip(WHITE_SPACE)
    fault = BLANK if not words else TRUNCATED if words[-1] not in ".!?" else 0
    return SPEAKERS.get(role[:1], 0) + 4 * fault


def _edits(after: Costs, code: int, state: int) -> list[tuple[str, int, int]]:
    """(letter, next state, cost of finishing) for each edit of the turn itself."""
    speaker, fault = code % 4, code // 4
    found = [("D", state, DELETE_COST + after[state])]
    if fault < BLANK:
        extra, spoken = TRUNCATED_COST * (fault == TRUNCATED), FOLLOWING[state]
        if speaker == spoken or (speaker == 1 and state == 0):
            found.append(("K", speaker, extra + after[speaker]))
        found.append(("R", spoken, extra + REROLE_COST + after[spoken]))
    return found


class Steps:
    """The steps of the dynamic programme, each worked out once.

    Costs are kept with their least one taken off, so only a few occur.
    """

    def __init__(self):
        self.costs: dict[tuple, Costs] = {}
        self.letters: dict[tuple, tuple[str, int, int]] = {}

    def before(self, after: Costs, code: int) -> Costs:
        """Costs before a turn from those after it."""
        found = self.costs.get((after, code))
        if found is None:
            own = [min(cost for *_, cost in _edits(after, code, state)) for state in range(4)]
            full = self._with_inserts(own)
            found = self.costs[after, code] = tuple(cost - min(full) for cost in full)
        return found

    @staticmethod
    def _with_inserts(own: list[int]) -> list[int]:
        once = [FOLLOWING[state] for state in range(4)]
        twice = [FOLLOWING[state] for state in once]
        return [
            min(own[s], INSERT_COST + own[once[s]], 2 * INSERT_COST + own[twice[s]]) for s in range(4)
        ]

    def edit(self, after: Costs, code: int, state: int) -> tuple[str, int, int]:
        """(letters, next state, cost) of the best edits at a turn, first by letter."""
        found = self.letters.get((after, code, state))
        if found is None:
            full = self._with_inserts(
                [min(cost for *_, cost in _edits(after, code, s)) for s in range(4)]
            )
            options = [(a, b, c) for a, b, c in _edits(after, code, state) if c == full[state]]
            if INSERT_COST + full[FOLLOWING[state]] == full[state]:
                options.append(("I", FOLLOWING[state], 0))
            letter, following, _ = min(options)
            if letter == "I":
                rest, end, cost = self.edit(after, code, FOLLOWING[state])
                found = "I" + rest, end, INSERT_COST + cost
            else:
                found = letter, following, full[state] - after[following]
            self.letters[after, code, state] = found
        return found

    def run(self, codes: bytes, after: Costs) -> Costs:
        """Costs before a chunk from those after it."""
        for code in reversed(codes):
            after = self.before(after, code)
        return after

    def fix(self, codes: bytes, earlier: Costs, after: Costs, first: Costs) -> Costs:
        """The same for new costs, stopping where the ``earlier`` run is met again."""
        for code in reversed(codes):
            if earlier == after:
                return first
            earlier, after = self.before(earlier, code), self.before(after, code)
        return after

    def trace(self, codes: bytes, after: Costs, state: int, last: bool) -> tuple[str, int, int]:
        """(letters, state at the end, cost) of a chunk entered in ``state``."""
        right = [after]
        for code in reversed(codes[1:]):
            right.append(self.before(right[-1], code))
        letters, total = [], 0
        for code, costs in zip(codes, reversed(right)):
            letter, state, cost = self.edit(costs, code, state)
            letters.append(letter)
            total += cost
        if last and FINISHED[state]:
            letters.append("I" * (FINISHED[state] // INSERT_COST))
            total, state = total + FINISHED[state], 3
        return "".join(letters), state, total


def repaired_turns(letters: str, state: int, roles: list[str], texts: list[str]) -> list[dict]:
    """The turns that the edits leave, entered in ``state``."""
    turns, row = [], 0
    for letter in letters:
        if letter != "D":
            kept = letter == "K"
            state = SPEAKERS[roles[row][0]] if kept else FOLLOWING[state]
            turns.append({
                "role": roles[row] if kept else NAMES[state],
                "text": "" if letter == "I" else texts[row],
            })
        row += letter != "I"
    return turns


CHUNK_FIELDS = (
    "part int, seq int, roles array<string>, texts array<string>, keys array<bigint>, codes binary, "
    "min_turn bigint, max_turn bigint, n_turns bigint"
)


def _arrow_batch(rows: list[dict], names: list[str], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([row[name] for row in rows], types.get(name)) for name in names], names
    )


def _chunks(turns: DataFrame, ties: list[str], chunk_turns: int) -> DataFrame:
    """Sorted turns as chunks; ``part`` and ``seq`` order those of one conversation."""
    names = ["conv_id", *(field.split()[0] for field in CHUNK_FIELDS.split(", "))]
    types = {
        "part": pa.int32(), "seq": pa.int32(), "roles": pa.list_(pa.string()), "texts": pa.list_(pa.string()),
        "keys": pa.list_(pa.int64()), "codes": pa.binary(),
        "min_turn": pa.int64(), "max_turn": pa.int64(), "n_turns": pa.int64(),
    }

    def described(rows: list[tuple], conv_id, seq: int) -> dict:
        roles, texts = [r[1] for r in rows], [r[2] for r in rows]
        keys = [xxhash.xxh3_64_intdigest(f"{len(a)}:{a}{b}") - 2**63 for a, b in zip(roles, texts)]
        codes, seen = bytearray(map(turn_code, roles, texts)), set()
        for i, key in enumerate(keys):
            if key in seen and codes[i] // 4 != BLANK:
                codes[i] = codes[i] % 4 + 4 * DUPLICATE
            seen.add(key)
        times = {r[0] for r in rows if r[0] is not None}
        return {
            "conv_id": conv_id, "part": TaskContext.get().partitionId(), "seq": seq, "roles": roles,
            "texts": texts, "keys": keys, "codes": bytes(codes), "n_turns": len(times),
            "min_turn": min(times, default=None), "max_turn": max(times, default=None),
        }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, ready, conv_id, chars, waiting, seq = [], [], None, 0, 0, 0
        for batch in batches:
            types["conv_id"] = batch.column(0).type
            for key, *turn in zip(*(column.to_pylist() for column in batch.columns[:4])):
                if rows and (key != conv_id or len(rows) >= chunk_turns or chars >= CHUNK_CHARS):
                    ready.append(described(rows, conv_id, seq))
                    seq, waiting = seq + 1, waiting + chars
                    rows, chars = [], 0
                    if waiting >= CHUNK_CHARS or len(ready) >= CHUNK_TURNS:
                        yield _arrow_batch(ready, names, types)
                        ready, waiting = [], 0
                conv_id = key
                rows.append(tuple(turn))
                chars += len(turn[2])
        if rows:
            ready.append(described(rows, conv_id, seq))
        if ready:
            yield _arrow_batch(ready, names, types)

    order = ["conv_id", "turn", *ties]
    kind = turns.schema["conv_id"].dataType.simpleString()
    return turns.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        run, f"conv_id {kind}, {CHUNK_FIELDS}"
    )


def _seen_before(own: DataFrame) -> DataFrame:
    """``part``, ``seq`` and ``seen``: keys of turns that an earlier chunk holds too."""
    keys = own.select("conv_id", "number", "part", "seq", F.explode(F.array_distinct("keys")).alias("key"))
    same = Window.partitionBy("conv_id", "key").orderBy("number")
    repeated = keys.withColumn("before", F.lag("number").over(same)).where("before IS NOT NULL")
    return repeated.groupBy("part", "seq").agg(F.collect_list("key").alias("seen"))


def _speculative(own: DataFrame) -> DataFrame:
    """Codes that know the other chunks' turns, and costs from speculative ones."""
    @F.udf("codes binary, left array<int>")
    def start(codes, keys, seen):
        marked, known = bytearray(codes), set(seen or ())
        for i, key in enumerate(keys):
            if key in known and codes[i] // 4 != BLANK:
                marked[i] = codes[i] % 4 + 4 * DUPLICATE
        return bytes(marked), list(Steps().run(bytes(marked), FINISHED))

    found = own.join(_seen_before(own), ["part", "seq"], "left").withColumn("new", start("codes", "keys", "seen"))
    return found.select(
        "part", "seq", "conv_id", "number", "last", F.col("new.codes").alias("codes"),
        F.array(*map(F.lit, FINISHED)).alias("right"), F.col("new.left").alias("left"),
    )


def _converged(costs: DataFrame, staging: Staging) -> DataFrame:
    """Fix-up passes over all chunks until none gets other costs from the one after it."""
    @F.udf("array<int>")
    def fix(codes, earlier, after, first):
        return list(Steps().fix(codes, tuple(earlier), tuple(after), tuple(first)))

    order = Window.partitionBy("conv_id").orderBy("number")
    number = 0
    while True:
        wanted = costs.select("part", "seq", "right", F.lead("left").over(order).alias("wanted"))
        wanted = staging.table(wanted.where("wanted != right").drop("right"), f"wanted-{number}")
        if wanted.isEmpty():
            return costs
        again = costs.join(broadcast_ids(wanted), ["part", "seq"], "left")
        after = F.coalesce("wanted", "right")  # where nothing changed, the pass ends at once
        again = again.withColumn("left", fix("codes", "right", after, "left")).withColumn("right", after)
        costs = staging.table(again.select(costs.columns), f"costs-{number}")
        number += 1


def _entered(costs: DataFrame) -> DataFrame:
    """Adds ``entry``, the state in which the chunk before leaves each one."""
    @F.udf("array<int>")
    def exits(codes, right, last):
        return [Steps().trace(codes, tuple(right), state, last)[1] for state in range(4)]

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = 0
        for batch in batches:
            entries = []
            for number, ends in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                state = state if number else 0
                entries.append(state)
                state = ends[state]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(entries, pa.int32())], ["part", "seq", "entry"]
            )

    # A few numbers per chunk, so that one task can follow a conversation.
    ends = costs.select("part", "seq", "number", exits("codes", "right", "last").alias("exits"), "conv_id")
    ordered = ends.repartition("conv_id").sortWithinPartitions("conv_id", "number").drop("conv_id")
    return costs.join(ordered.mapInArrow(follow, "part int, seq int, entry int"), ["part", "seq"])


def repair_conversations(
    turns: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    tie_columns: tuple[str, ...] | None = None,
    chunk_turns: int = CHUNK_TURNS,
) -> DataFrame:
    """The repaired turns of every conversation, with the edits that led there.

    Turns are taken by ``turn_col``, NULLs first; equal ones by ``tie_columns``,
    then by role and text. NULL roles and texts count as one space. Blank turns, and those
    whose role and text came before in the conversation, are always deleted. Rows
    without a conversation id are one conversation; an empty table gives no rows.

    One row per chunk of a conversation, all but the longest having one: ``conv_id``,
    ``number`` (from 0), ``audit`` (a letter per edit: Keep, Rerole, Delete, Insert),
    ``cost``, ``turns`` (role and text of each turn left), ``codes`` (speaker and fault
    of each turn given) and the least, greatest and number of different turn numbers.
    """
    ties = {f"tie_{i}": F.col(f"`{c}`") for i, c in enumerate(tie_columns or ())}
    space = F.lit(" ")
    rows = turns.select(
        F.col(f"`{conv_col}`").alias("conv_id"), F.col(f"`{turn_col}`").cast("bigint").alias("turn"),
        F.coalesce(F.col(f"`{role_col}`"), space).alias("role"),
        F.coalesce(F.col(f"`{text_col}`"), space).alias("text"),
        *[column.alias(name) for name, column in ties.items()],
    )
    staging = Staging(turns.sparkSession, "conversations")
    chunks = staging.table(_chunks(rows, [*ties, "role", "text"], chunk_turns), "chunks")

    order = Window.partitionBy("conv_id").orderBy("part", "seq")
    places = chunks.select(
        "part", "seq", (F.row_number().over(order) - 1).alias("number"),
        F.lead("seq").over(order).isNull().alias("last"),
    )
    split = staging.table(places.where("number > 0 OR NOT last"), "split")
    own = chunks.join(broadcast_ids(split), ["part", "seq"])
    costs = _converged(staging.table(_speculative(own), "costs"), staging)
    known = _entered(costs).select(
        "part", "seq", "number", "last", "right", "entry", F.col("codes").alias("marked")
    )
    joined = chunks.join(broadcast_if_small(known), ["part", "seq"], "left").select(
        "conv_id", F.coalesce("number", F.lit(0)).alias("number"), F.coalesce("last", F.lit(True)),
        F.coalesce("right", F.array(*map(F.lit, FINISHED))), F.coalesce("entry", F.lit(0)),
        F.coalesce("marked", "codes").alias("codes"), "roles", "texts", "min_turn", "max_turn", "n_turns",
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = Steps()
        for whole in batches:
            for at in range(0, whole.num_rows, 64):
                batch = whole.slice(at, 64)
                audits, costs, kept = [], [], []
                for last, right, entry, codes, roles, texts in zip(
                    *(column.to_pylist() for column in batch.columns[2:8])
                ):
                    audit, _, cost = steps.trace(codes, tuple(right), entry, last)
                    audits.append(audit)
                    costs.append(cost)
                    kept.append(repaired_turns(audit, entry, roles, texts))
                turn = pa.struct([("role", pa.string()), ("text", pa.string())])
                yield pa.RecordBatch.from_arrays(
                    [
                        *batch.columns[:2], pa.array(audits), pa.array(costs, pa.int64()),
                        pa.array(kept, pa.list_(turn)), batch.column(5), *batch.columns[8:],
                    ],
                    ["conv_id", "number", "audit", "cost", "turns", "codes", "min_turn", "max_turn", "n_turns"],
                )

    kind = rows.schema["conv_id"].dataType.simpleString()
    return joined.mapInArrow(
        run,
        f"conv_id {kind}, number int, audit string, cost bigint, turns array<struct<role: string, text: string>>, "
        "codes binary, min_turn bigint, max_turn bigint, n_turns bigint",
    )


REPORT_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
ORDERLY = {(1, 2), (2, 3), (3, 2)}


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` the
    turns with that fault; ``illegal`` neighbouring turns whose speakers can't follow
    one another. With them come ``cost``, ``audit`` and ``repaired_sha256``, a digest of
    the repaired turns as lines of ``role:text``. A conversation's chunks are read one
    after the other, so only its audit has to fit in memory.
    """
    names = ["conv_id", *REPORT_COUNTS, "audit", "repaired_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready, state, key_type = [], None, None

        def closed() -> dict:
            if state["low"] is not None:
                state["gaps"] = state["high"] - state["low"] + 1 - state["different"]
            return state | {"audit": "".join(state["audits"]), "repaired_sha256": state["hash"].hexdigest()}

        for batch in batches:
            key_type = batch.column(0).type
            for row in batch.to_pylist():
                if row["number"] == 0:
                    if state:
                        ready.append(closed())
                    state = dict.fromkeys(REPORT_COUNTS, 0) | {
                        "conv_id": row["conv_id"], "audits": [], "hash": hashlib.sha256(), "lines": 0,
                        "speaker": None, "low": None, "high": None, "different": 0,
                    }
                for code in row["codes"]:
                    speaker, fault = code % 4, code // 4
                    if fault:
                        state[("truncated", "blank", "duplicate")[fault - 1]] += 1
                    if state["speaker"] is not None:
                        state["illegal"] += (state["speaker"], speaker) not in ORDERLY
                    state["speaker"] = speaker
                if row["n_turns"]:
                    # A turn number on both sides of a cut is one.
                    state["different"] += row["n_turns"] - (state["high"] == row["min_turn"])
                    state["high"] = row["max_turn"]
                    if state["low"] is None:
                        state["low"] = row["min_turn"]
                state["cost"] += row["cost"]
                state["audits"].append(row["audit"])
                for turn in row["turns"]:
                    line = ("\n" if state["lines"] else "") + f"{turn['role']}:{turn['text']}"
                    state["hash"].update(line.encode())
                    state["lines"] += 1
            if len(ready) >= 1000:
                yield _arrow_batch(ready, names, {"conv_id": key_type})
                ready = []
        if state:
            ready.append(closed())
        if ready:
            yield _arrow_batch(ready, names, {"conv_id": key_type})

    kind = repaired.schema["conv_id"].dataType.simpleString()
    counts = ", ".join(f"{name} bigint" for name in REPORT_COUNTS)
    return repaired.repartition("conv_id").sortWithinPartitions("conv_id", "number").mapInArrow(
        run, f"conv_id {kind}, {counts}, audit string, repaired_sha256 string"
    )


def with_missing_conversations(report: DataFrame, conversations: DataFrame) -> DataFrame:
    """Adds the ids of ``conversations`` that have no turn left: nothing found, nothing done."""
    ids = conversations.select(F.col("conv_id").alias("_id")).distinct()
    joined = ids.join(report, F.col("_id").eqNullSafe(F.col("conv_id")), "left")
    return joined.select(
        F.col("_id").alias("conv_id"), *[F.coalesce(c, F.lit(0)).alias(c) for c in REPORT_COUNTS],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
