"""Repairing conversations so that an optional system message opens and user and assistant then take turns.

Every message is kept, given the role that is due, or deleted. The cheapest
sequence of these edits is the conversation's audit, one letter per message; of
equally cheap ones the first in alphabetical order counts.

Only four positions in the turn order exist (`STATES`), so a conversation has at
most four candidate audits at any message. They share their beginnings: an audit
is a linked node that knows its letter, a rolling hash of all letters so far and
its ancestors 1, 2, 4, ... messages back. Equally cheap audits are compared by
finding their longest common prefix along these ancestors. Equal hashes are
checked letter by letter, once: verified equals then share their ancestors.

The edits work on one character per message. Spark sorts the messages, finds
repeated ones and joins the edits back to the texts, so the longest conversation
needs no more memory in one task than its own audit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cubewright.llm.storage import stored

SPACE = r"\x20\x09-\x0D"
RUN = 8_192                      # messages whose edits are linked at a time
RADIX, MODULUS = 1_000_003, 2**61 - 1

# Positions in the turn order: nothing yet, after a system, user or assistant message.
STATES = START, SYSTEM, USER, ASSISTANT = range(4)
# Messages by role initial (s, u, a, other) and condition (sound, unfinished, to be deleted), 'a' to 'l'.
ROLES = "sua"
SOUND, UNFINISHED, DELETED = range(3)
NEVER = 10**15


class Costs(NamedTuple):
    """What edits cost. An inserted message must cost more than deleting two.

    Then no cheapest repair inserts one: without it and the neighbour that it
    completes, the turns still alternate, for less.
    """

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    unfinished: int = 5


class Node:
    """An audit up to one message: its last letter, a hash of all letters and earlier nodes by powers of two."""

    __slots__ = ("letter", "hash", "up")

    def __init__(self, letter: int, parent: Node | None = None):
        self.letter = letter
        if parent is None:
            self.hash, self.up = letter, ()
            return
        self.hash = (parent.hash * RADIX + letter) % MODULUS
        up = [parent]
        while len(up[-1].up) >= len(up):
            up.append(up[-1].up[len(up) - 1])
        self.up = tuple(up)


def same(a: Node, b: Node) -> bool:
    """Whether two audits of one length are equal. Verified equals share their ancestors afterwards."""
    if a is b:
        return True
    if a.hash != b.hash:
        return False
    pairs = []
    while a is not b:
        if a.letter != b.letter:
            return False
        pairs.append((a, b))
        if not a.up:
            break
        a, b = a.up[0], b.up[0]
    for a, b in pairs:
        b.up = a.up
    return True


def before(a: Node, b: Node) -> bool:
    """Whether audit `a` comes before `b` of the same length in alphabetical order."""
    if same(a, b):
        return False
    step = len(a.up) - 1
    while step >= 0:
        if step < len(a.up) and not same(a.up[step], b.up[step]):
            a, b = a.up[step], b.up[step]
        else:
            step -= 1
    return a.letter < b.letter


def _moves(costs: Costs) -> dict[str, list[list[tuple[int, int, int]]]]:
    """For each kind of message and state: (letter, next state, cost) of the edits allowed.

    U and A stand for a message given the role user or assistant.
    """
    moves = {}
    for role in range(4):
        for condition in range(3):
            table = []
            for state in STATES:
                due = ASSISTANT if state == USER else USER
                edits = [(ord("D"), state, costs.delete)]
                if condition != DELETED:
                    extra = costs.unfinished if condition == UNFINISHED else 0
                    if role + 1 == due or (role + 1 == SYSTEM and state == START):
                        edits.append((ord("K"), role + 1, extra))
                    edits.append((ord("U" if due == USER else "A"), due, extra + costs.rerole))
                table.append(edits)
            moves[chr(97 + 3 * role + condition)] = table
    return moves


def cheapest_edits(runs: list[str], costs: Costs = Costs()) -> tuple[int, list[str]]:
    """Cost and letters (K, D, U, A) of the best audit of consecutive runs of messages.

    Nodes are linked within a run. Between runs only the letters of the four
    candidates remain, and their alphabetical order as first letters of the next.
    """
    if costs.insert <= 2 * costs.delete:
        raise ValueError("inserting must cost more than deleting two messages")
    moves = _moves(costs)
    alike = {ord("U"): ord("R"), ord("A"): ord("R")}
    total = [0, NEVER, NEVER, NEVER]
    rank = [0, 0, 0, 0]
    finished = []
    for run in runs:
        now: list = [(total[s], Node(rank[s]), (s, None, 0)) if total[s] < NEVER else None for s in STATES]
        for kind in run:
            table = moves[kind]
            after: list = [None] * 4
            for state, candidate in enumerate(now):
                if candidate is None:
                    continue
                cost, node, trail = candidate
                for letter, target, extra in table[state]:
                    rival = after[target]
                    if rival is not None and rival[0] < cost + extra:
                        continue
                    fresh = Node(alike.get(letter, letter), node)
                    if rival is None or cost + extra < rival[0] or before(fresh, rival[1]):
                        after[target] = (cost + extra, fresh, (trail[0], trail, letter))
            now = after
        paths = []
        for candidate in now:
            letters = []
            trail = candidate[2] if candidate else None
            while trail and trail[1] is not None:
                letters.append(trail[2])
                trail = trail[1]
            paths.append((candidate[2][0], bytes(reversed(letters)).decode()) if candidate else None)
        finished.append(paths)
        total = [c[0] if c else NEVER for c in now]
        live = [s for s in STATES if now[s]]
        rank = [sum(before(now[t][1], now[s][1]) for t in live) if now[s] else 0 for s in STATES]
    end = min((START, ASSISTANT), key=lambda s: (total[s], rank[s]))
    cost, edits = total[end], []
    for paths in reversed(finished):
        end, letters = paths[end]
        edits.append(letters)
    return cost, edits[::-1]


def illegal_pairs(runs: list[str]) -> int:
    """Neighbours other than system-user, user-assistant and assistant-user."""
    wrong, last = 0, None
    for run in runs:
        for kind in run:
            role = (ord(kind) - 97) // 3
            wrong += last is not None and (last, role) not in ((0, 1), (1, 2), (2, 1))
            last = role
    return wrong


def _edit(costs: Costs):
    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch["runs"].to_pylist()
            found = [cheapest_edits(r, costs) for r in runs]
            yield pa.RecordBatch.from_arrays(
                [batch["conv"], pa.array([illegal_pairs(r) for r in runs], pa.int64()), pa.array([c for c, _ in found], pa.int64()),
                 batch["places"], pa.array([e for _, e in found], pa.list_(pa.string()))],
                ["conv", "illegal", "cost", "places", "edits"])
    return edit


class Repair(NamedTuple):
    """`report` has one row per conversation, `messages` one per message that remains."""

    report: DataFrame
    messages: DataFrame


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", costs: Costs = Costs()) -> Repair:
    """Find faults in conversations and repair the order of their roles at the least cost.

    Messages stand in the order of their turn, nulls first; those of one turn
    in the order of role and a hash of the text. A blank message (no text
    beyond white space) and one whose role and text came earlier in the
    conversation must go. One that does not end in `.`, `!` or `?` is truncated
    and costs extra where it stays. Each message counts for its first fault.

    `report` holds the id, gaps (turn numbers missing between the first and
    the last), blank, duplicate, truncated, illegal (neighbours out of order),
    cost and audit (K kept, R given another role, D deleted). `messages` holds
    the id, position (ascending, with gaps), role and text of what remains.

    Null roles and texts count as empty, and null turns leave no gaps. Rows
    without a conversation id form one conversation. Other columns are not
    read, and an empty table gives empty results.
    """
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    rows = turns.select(F.col(id_col).alias("conv"), F.col(turn_col).alias("turn"), role.alias("role"),
                        F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"))
    ends = F.rtrim(F.col("text"), F.lit(" \t\n\x0b\f\r"))
    groups = (rows.withColumn("blank", ends == "").withColumn("open", ~F.right(ends, F.lit(1)).isin(".", "!", "?"))
              .groupBy("conv", "turn", "role", "digest", "blank", "open").agg(F.count("*").alias("copies")))
    order = [F.col("conv"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]
    placed = stored(groups.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("place", F.monotonically_increasing_id()))
    firsts = placed.groupBy("conv", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    kind = F.when(F.col("blank") | F.col("first").isNull(), DELETED).when(F.col("open"), UNFINISHED).otherwise(SOUND)
    initial = F.position(F.substring("role", 1, 1), F.lit(ROLES))
    role_number = F.when((F.col("role") == "") | (initial == 0), 3).otherwise(initial - 1)

    def letter(condition) -> F.Column:
        return F.char(F.lit(97) + 3 * role_number + condition)

    marked = (placed.join(firsts, "place", "left").withColumn("run", F.floor(F.col("place") / RUN))
              .withColumn("letters", F.concat(letter(kind), F.repeat(letter(F.lit(DELETED)), (F.col("copies") - 1).cast("int")))))
    counts = marked.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        F.sum(F.when(F.col("blank"), F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.when(~F.col("blank"), F.col("copies") - F.when(F.col("first"), 1).otherwise(0)).otherwise(0)).alias("duplicate"),
        F.count_if(~F.col("blank") & F.col("first") & F.col("open")).alias("truncated"))

    def in_order(rows: F.Column) -> F.Column:
        return F.array_sort(F.collect_list(rows))

    runs = marked.groupBy("conv", "run").agg(in_order(F.struct("place", "letters")).alias("l")).select(
        "conv", "run", F.array_join("l.letters", "").alias("letters"))
    edited = stored(runs.groupBy("conv").agg(in_order(F.struct("run", "letters")).alias("r"))
                    .select("conv", F.col("r.letters").alias("runs"), F.col("r.run").alias("places"))
                    .mapInArrow(_edit(costs), f"conv {dict(rows.dtypes)['conv']}, illegal long, cost long, places array<long>, edits array<string>"))
    audit = F.translate(F.array_join("edits", ""), "UA", "RR")
    matched = edited.withColumnRenamed("conv", "its")
    report = counts.join(matched, F.col("conv").eqNullSafe(F.col("its"))).select(
        F.col("conv").alias(id_col), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", audit.alias("audit"))

    # A message that stays is the first with its role and text, which identify it from here on.
    by_run = (edited.select(F.col("conv").alias("its"), F.explode(F.arrays_zip("places", "edits")).alias("e"))
              .select("its", F.col("e.places").alias("its_run"), F.col("e.edits").alias("edits")))
    earlier = Window.partitionBy("conv", "run").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    at = F.coalesce(F.sum("copies").over(earlier), F.lit(0)) + 1
    kept = (marked.withColumn("at", at.cast("int")).where("first")
            .join(by_run, F.col("conv").eqNullSafe(F.col("its")) & (F.col("run") == F.col("its_run")))
            .withColumn("edit", F.substring("edits", F.col("at"), F.lit(1))).where("edit <> 'D'")
            .select(F.col("conv").alias("its"), F.col("role").alias("old"), F.col("digest").alias("its_digest"), "place", "edit"))
    texts = rows.groupBy("conv", "role", "digest").agg(F.first("text").alias("text"))
    new_role = F.when(F.col("edit") == "U", "user").when(F.col("edit") == "A", "assistant").otherwise(F.col("role"))
    messages = texts.join(kept, F.col("conv").eqNullSafe(F.col("its")) & (F.col("role") == F.col("old"))
                          & (F.col("digest") == F.col("its_digest"))).select(
        F.col("conv").alias(id_col), F.col("place").alias("position"), new_role.alias("role"), "text")
    return Repair(report, messages)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's lines, which arrive in order and are not kept."""
    current, running = None, None
    for batch in batches:
        done = []
        for conv, line in zip(batch["conv"].to_pylist(), batch["line"].to_pylist()):
            if running is None or conv != current:
                if running is not None:
                    done.append((current, running.hexdigest()))
                current, running = conv, hashlib.sha256(line.encode())
            else:
                running.update(b"\n" + line.encode())
        yield pa.RecordBatch.from_pandas(pd.DataFrame(done, columns=["conv", "digest"]), schema=pa.schema(
            [("conv", batch.schema.field("conv").type), ("digest", pa.string())]), preserve_index=False)
    if running is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], batch.schema.field("conv").type), pa.array([running.hexdigest()])],
                                         ["conv", "digest"])


def conversation_digests(messages: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation's `role:text` lines in order of position: (id, digest)."""
    lines = messages.select(F.col(id_col).alias("conv"), "position", F.concat("role", F.lit(":"), "text").alias("line"))
    kind = dict(lines.dtypes)["conv"]
    return (lines.repartition("conv").sortWithinPartitions("conv", "position").select("conv", "line")
            .mapInArrow(_digest, f"conv {kind}, digest string").withColumnRenamed("conv", id_col))
