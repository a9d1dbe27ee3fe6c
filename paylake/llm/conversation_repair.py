"""Repair the turn structure of conversations at the lowest cost, with an audit of the edits.

A sound conversation opens with at most one system turn and then alternates
between user and assistant, ending with the assistant. Rows are kept, given
another role or deleted, and empty turns are inserted, whatever is cheapest.

Each row is a symbol of its role and fault. What a run of equal symbols costs
is a power of the symbol's min-plus matrix over the four states of a
conversation, so runs of any length take a few products, and pieces of a long
conversation can be costed apart. Once the cost behind every piece is known,
the pieces choose their edits independently.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.llm.common import stored

DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
NEVER = 1 << 40

# States: nothing said yet, after the system turn, after a user turn, after an assistant turn.
STATES = range(4)
NEXT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
# The turn that a new or changed role has to be in each state.
WANTED = {0: "u", 1: "u", 2: "a", 3: "u"}
ROLES = {"u": "user", "a": "assistant"}
# Cost of the turns to insert behind the last row.
CLOSING = (0, 2 * INSERT, INSERT, 0)

Matrix = tuple[tuple[int, ...], ...]
UNIT: Matrix = tuple(tuple(0 if p == q else NEVER for q in STATES) for p in STATES)


def product(x: Matrix, y: Matrix) -> Matrix:
    return tuple(tuple(min(x[p][r] + y[r][q] for r in STATES) for q in STATES) for p in STATES)


def behind(x: Matrix, costs: tuple[int, ...]) -> tuple[int, ...]:
    """Lowest cost from each state, if ``costs`` are those from the states that ``x`` leads to."""
    return tuple(min(x[p][r] + costs[r] for r in STATES) for p in STATES)


def edits(role: str, fault: str, state: int) -> Iterator[tuple[str, int, int]]:
    """``(initial, cost, next state)`` of what may be done to a row, by ascending initial."""
    yield "D", DELETE, state
    if fault in "bd":
        return
    extra = TRUNCATED if fault == "t" else 0
    if state in NEXT.get(role, {}):
        yield "K", extra, NEXT[role][state]
    yield "R", REROLE + extra, NEXT[WANTED[state]][state]


@lru_cache(maxsize=None)
def power(role: str, fault: str, exponent: int) -> Matrix:
    """Costs of 2 ** exponent rows of one symbol, with the turns inserted before them."""
    if exponent:
        half = power(role, fault, exponent - 1)
        return product(half, half)
    row = [[NEVER] * 4 for _ in STATES]
    for start in STATES:
        state, paid = start, 0
        for _ in range(3):
            for _, cost, after in edits(role, fault, state):
                row[start][after] = min(row[start][after], paid + cost)
            state, paid = NEXT[WANTED[state]][state], paid + INSERT
    return tuple(map(tuple, row))


def run_matrix(symbol: tuple[str, str], length: int) -> Matrix:
    out = UNIT
    for exponent in range(length.bit_length()):
        if length >> exponent & 1:
            out = product(out, power(*symbol, exponent))
    return out


@lru_cache(maxsize=10_000)
def piece_matrix(roles: str, faults: str) -> Matrix:
    """Costs of a piece of a conversation from each state to each state."""
    out = UNIT
    for symbol, run in groupby(zip(roles, faults)):
        out = product(out, run_matrix(symbol, sum(1 for _ in run)))
    return out


@lru_cache(maxsize=10_000)
def unroll(roles: str, faults: str, state: int, after: tuple[int, ...], last: bool) -> tuple[str, int]:
    """The cheapest edits of a piece from ``state``, ASCII-least among equals, and the state they end in.

    ``after`` holds the lowest cost of what follows the piece, from each state.
    """
    costs = [after]
    for symbol in zip(reversed(roles), reversed(faults)):
        costs.append(behind(power(*symbol, 0), costs[-1]))
    costs.reverse()
    audit = []
    for i, symbol in enumerate(zip(roles, faults)):
        while True:
            # Inserting comes after deleting and before the others in ASCII order.
            choices = {name: (cost + costs[i + 1][to], to) for name, cost, to in edits(*symbol, state)}
            inserted = NEXT[WANTED[state]][state]
            choices["I"] = INSERT + costs[i][inserted], inserted
            name = min(n for n, (cost, _) in choices.items() if cost == costs[i][state])
            state = choices[name][1]
            audit.append(name)
            if name != "I":
                break
    while last and CLOSING[state]:
        state = NEXT[WANTED[state]][state]
        audit.append("I")
    return "".join(audit), state


def fault_of(text: Column, repeated: Column) -> Column:
    """``b``lank, ``d``uplicate, ``t``runcated or ``-``; the first that holds."""
    end = F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    return F.when(end == "", "b").when(repeated, "d").when(~end.isin(".", "!", "?"), "t").otherwise("-")


def marked_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, pos, initial, fault``: the rows in order, each with its fault.

    Sorted by conversation, turn (missing ones first) and place in the input; ``pos``
    counts up in that order, without a gap inside a partition.
    """
    row = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
                       F.monotonically_increasing_id().alias("place"))
    order = ["conv_id", "turn", "place"]
    placed = stored(row.repartitionByRange(*order).sortWithinPartitions(*order).drop("place")
                    .withColumn("pos", F.monotonically_increasing_id()), "turns_in_order")
    said = [F.xxhash64("conv_id", F.col("conv_id").isNull(), "role", "text", F.lit(seed)).alias(f"h{seed}") for seed in (1, 2)]
    keyed = placed.select("*", *said)
    first = keyed.groupBy("h1", "h2").agg(F.min("pos").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    return stored(keyed.join(first, ["h1", "h2"], "left")
                  .withColumn("initial", F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("x"))
                  .withColumn("fault", fault_of(F.col("text"), F.coalesce(F.col("pos") > F.col("first"), F.lit(False))))
                  .drop("h1", "h2", "first"), "turns_marked")


def chosen_edits(marked: DataFrame) -> DataFrame:
    """``conv_id, part, start, audit, from_state, cost, roles, faults``: the edits of each piece of a conversation.

    A piece is what one partition of ``marked`` holds of a conversation, ``start`` the
    ``pos`` of its first row and ``cost`` that of the whole conversation from its first piece on.
    """
    inside = F.sort_array(F.collect_list(F.struct("pos", "initial", "fault")))
    pieces = stored(marked.groupBy("conv_id", F.shiftright("pos", 33).alias("part")).agg(inside.alias("x"))
                    .select("conv_id", "part", F.col("x")[0]["pos"].alias("start"), F.array_join("x.initial", "").alias("roles"),
                            F.array_join("x.fault", "").alias("faults")), "conversation_pieces")
    conv = pieces.schema["conv_id"].dataType.simpleString()

    def cost(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [sum(piece_matrix(r, f), ()) for r, f in zip(b["roles"].to_pylist(), b["faults"].to_pylist())]
            yield pa.RecordBatch.from_arrays([b["conv_id"], b["part"], pa.array(found, pa.list_(pa.int64()))], ["conv_id", "part", "costs"])

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """From the last piece of each conversation back to its first."""
        for b in batches:
            after = []
            for parts in b["pieces"].to_pylist():
                costs, out = CLOSING, []
                for x in reversed(parts):
                    out.append({"part": x["part"], "after": costs, "last": len(out) == 0})
                    costs = behind(tuple(tuple(x["costs"][4 * p:4 * p + 4]) for p in STATES), costs)
                after.append([{**x, "cost": costs[0]} for x in out])
            kind = pa.list_(pa.struct([("part", pa.int64()), ("after", pa.list_(pa.int64())), ("last", pa.bool_()), ("cost", pa.int64())]))
            yield pa.RecordBatch.from_arrays([b["conv_id"], pa.array(after, kind)], ["conv_id", "x"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The edits from every state that the piece may begin in."""
        for b in batches:
            rows = zip(*(b[c].to_pylist() for c in ("roles", "faults", "after", "last")))
            out = [[dict(zip(("audit", "state"), unroll(r, f, s, tuple(a), z))) for s in STATES] for r, f, a, z in rows]
            kind = pa.list_(pa.struct([("audit", pa.string()), ("state", pa.int64())]))
            yield pa.RecordBatch.from_arrays([b["conv_id"], b["part"], b["cost"], pa.array(out, kind)], ["conv_id", "part", "cost", "choices"])

    same = "l.conv_id <=> r.conv_id AND l.part = r.part"
    costs = pieces.select("conv_id", "part", "roles", "faults").mapInArrow(cost, f"conv_id {conv}, part long, costs array<long>")
    ends = (costs.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "costs"))).alias("pieces"))
            .mapInArrow(follow, f"conv_id {conv}, x array<struct<part: long, after: array<long>, last: boolean, cost: long>>")
            .select("conv_id", F.inline("x")))
    choices = stored(pieces.alias("l").join(ends.alias("r"), F.expr(same)).select("l.*", "after", "last", "cost")
                     .mapInArrow(choose, f"conv_id {conv}, part long, cost long, choices array<struct<audit: string, state: long>>"), "conversation_choices")
    # Follow the states from piece to piece. Their edits stay out of this step.
    walk = F.expr("""aggregate(pieces, array(0L), (went, x) -> concat(went, array(x.to[cast(element_at(went, -1) AS INT)])))""")
    states = (choices.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", F.col("choices.state").alias("to")))).alias("pieces"))
              .select("conv_id", F.explode(F.arrays_zip(F.col("pieces.part").alias("part"), walk.alias("state"))).alias("x"))
              .select("conv_id", "x.*").filter("part IS NOT NULL"))
    picked = (choices.alias("l").join(states.alias("r"), F.expr(same))
              .select("l.conv_id", "l.part", "cost", "state", F.col("choices")[F.col("state").cast("int")]["audit"].alias("audit")))
    return stored(pieces.alias("l").join(picked.alias("r"), F.expr(same)).select("l.*", "cost", "state", "audit"), "conversation_edits")


def repaired_turns(marked: DataFrame, chosen: DataFrame) -> DataFrame:
    """``conv_id, pos, step, role, text``: the repaired conversations, sorted by the two numbers.

    Inserted turns have an empty text and the ``pos`` of the row they stand before, or of the last row.
    """

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for every turn of the result."""
        for b in batches:
            for start, n, state, audit, roles in zip(*(b[c].to_pylist() for c in ("start", "n", "state", "audit", "roles"))):
                at, step, out = 0, 0, []
                for name in audit:
                    role = None
                    if name in "IR":
                        role = WANTED[state]
                        state = NEXT[role][state]
                    elif name == "K":
                        state = NEXT[roles[at]][state]
                    if name != "D":
                        out.append((start + min(at, n - 1), step, name, ROLES.get(role)))
                    at, step = at + (name != "I"), step + 1
                for k in range(0, len(out), 100_000):
                    columns = zip(*out[k:k + 100_000])
                    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["pos", "step", "edit", "given"])

    turns = (chosen.select("start", F.length("roles").alias("n"), "state", "audit", "roles")
             .mapInArrow(spelled, "pos long, step long, edit string, given string"))
    return (turns.join(marked.select("conv_id", "pos", "role", "text"), "pos")
            .select("conv_id", "pos", "step", F.coalesce("given", "role").alias("role"), F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text")))


def digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each repaired conversation as ``role:text`` lines, read as a stream."""
    conv = repaired.schema["conv_id"].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for b in batches:
            done = []
            for conv_id, line in zip(b["conv_id"].to_pylist(), b["line"].to_pylist()):
                if state is None or conv_id != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = conv_id, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
            if done:
                yield rows(done, b.schema.field("conv_id").type)
            kind = b.schema.field("conv_id").type
        if state is not None:
            yield rows([(current, state.hexdigest())], kind)

    def rows(found: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        ids, sums = zip(*found)
        return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(sums, pa.string())], ["conv_id", "sha256"])

    return (repaired.repartition("conv_id").sortWithinPartitions("conv_id", "pos", "step")
            .select("conv_id", F.concat_ws(":", "role", "text").alias("line")).mapInArrow(hashed, f"conv_id {conv}, sha256 string"))


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits with their cost, and a digest of the result.

    ``turns`` has conv_id, turn, role and text; further columns are ignored. Rows with
    the same turn keep the order of the input. A missing role or text counts as one
    space, and rows without a conv_id form one conversation. ``audit`` holds the
    initials of the edits (Keep, Rerole, Delete, Insert) in order; of equally cheap
    ones the ASCII-least. ``gaps`` counts the numbers missing between the first and last turn.
    """
    marked = marked_turns(turns)
    chosen = chosen_edits(marked)
    count = lambda fault: F.count_if(F.col("fault") == fault)
    faults = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        count("b").alias("blank"), count("d").alias("duplicate"), count("t").alias("truncated"))
    pair = F.expr("size(filter(sequence(1, greatest(length(roles) - 1, 1)), i -> length(roles) > i AND substring(roles, i, 2) NOT IN ('su', 'ua', 'au')))")
    ends = F.sort_array(F.collect_list(F.struct("part", F.substring("roles", 1, 1).alias("first"), F.substring("roles", -1, 1).alias("last"), "audit")))
    between = F.expr("size(filter(sequence(1, size(x)), i -> i < size(x) AND concat(x[i - 1].last, x[i].first) NOT IN ('su', 'ua', 'au')))")
    audits = (chosen.groupBy("conv_id").agg(F.max("cost").alias("cost"), F.sum(pair).alias("illegal"), ends.alias("x"))
              .select("conv_id", "cost", (F.col("illegal") + between).cast("long").alias("illegal"), F.array_join("x.audit", "").alias("audit")))
    same = F.expr("l.conv_id <=> r.conv_id")
    report = faults.alias("l").join(audits.alias("r"), same).select("l.*", "illegal", "cost", "audit")
    nothing = hashlib.sha256().hexdigest()
    return (report.alias("l").join(digests(repaired_turns(marked, chosen)).alias("r"), same, "left")
            .select("l.*", F.coalesce("sha256", F.lit(nothing)).alias("repaired_sha256")))
