"""Repairs the turn structure of conversations with the cheapest edits.

A conversation should be an optional system message and then pairs of a user and an assistant
message.  Its rows and the roles that may follow form a lattice: a node is a place in the
conversation together with the last role written, and every edit is an arc with a whole-number cost.
An auction finds the cheapest way through: a path grows from a node along its cheapest arc, and where
a node's price is too low for that, the price rises and the path draws back.  Nodes are settled from
the last row to the first, so each path ends at a node whose price is known.  Settled prices are the
exact costs to the end; an arc that costs just the difference of its nodes' prices lies on a cheapest
way, and following the first of these by name gives the first of all cheapest lists of edits.

Before it is solved, a conversation is one letter for each of its rows, as long as the list of edits
in the result, so one with many rows needs no more memory than its own result.  Rows are put in order
in ranges that split long conversations.  Only the repaired text of one conversation passes through
one task, row by row, because it is written and hashed in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What was written last: nothing, the system message, a user's or an assistant's message.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
#: The role that may be written next, its name and the state it leads to.
NEXT = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5

#: Letter of a row: its role's initial (s, u, a or -), by its fault.
FAULTS = {"": "sua-", "truncated": "SUA_", "blank": "1234", "duplicate": "5678"}
_CODES = {code: ("sua-"[i], fault) for fault, codes in FAULTS.items() for i, code in enumerate(codes)}


def _row_arcs(code: str, state: int) -> list[tuple[str, int, int]]:
    """(edit, cost, next state) of all ways past a row; in order of the edits' letters."""
    initial, fault = _CODES[code]
    arcs = [("D", DELETE, state)]
    if fault in ("", "truncated"):
        extra = TRUNCATED if fault else 0
        role, after = NEXT[state]
        if initial == role[0]:
            arcs.append(("K", KEEP + extra, after))
        elif initial == "s" and state == START:
            arcs.append(("K", KEEP + extra, SYSTEM))
        arcs.append(("R", REROLE + extra, after))
    return arcs


def _arcs(code: str | None, state: int) -> list[tuple[str, int, int, bool]]:
    """(edit, cost, next state, does it pass the row) out of a node; ``code`` is None after the last row."""
    arcs = [(*arc, True) for arc in _row_arcs(code, state)] if code else []
    return sorted([*arcs, ("I", INSERT, NEXT[state][1], False)])


@lru_cache(maxsize=1 << 16)
def _settled(code: str | None, after: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    """Prices of the four nodes before a row, less the smallest of them, and that smallest one.

    ``after`` holds the prices of the nodes behind the row.
    """
    prices = [min(after)] * 4
    known = set()
    if code is None:
        for state in ENDS:
            prices[state] = 0
            known.add(state)
    for origin in range(4):
        path = [origin]
        while path and path[-1] not in known:
            node = path[-1]
            price, step, passes = min((cost + (after if over else prices)[to], to, over) for _, cost, to, over in _arcs(code, node))
            if prices[node] < price:
                prices[node] = price
                if len(path) > 1:
                    path.pop()
            elif passes:
                break
            else:
                path.append(step)
        known.update(path)
    least = min(prices)
    return tuple(p - least for p in prices), least


@lru_cache(maxsize=1 << 16)
def _steps(code: str | None, before: tuple[int, ...], least: int, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """(first edits by name on a cheapest way past a row, next state); ``before`` and ``least`` as settled."""
    edits = ""
    while code or state not in ENDS:
        for edit, cost, to, passes in _arcs(code, state):
            if before[state] + least == cost + (after[to] if passes else before[to] + least):
                edits, state = edits + edit, to
                break
        if passes:
            break
    return edits, state


def cheapest_edits(codes: str) -> tuple[int, str]:
    """(cost, edits) that turn rows with these letters into a sound conversation.

    The edits are K(eep), R(erole), D(elete) and I(nsert), the first by name of all cheapest lists.
    """
    layers, total = [_settled(None, (0, 0, 0, 0))], 0
    for code in reversed(codes):
        layers.append(_settled(code, layers[-1][0]))
    total = sum(least for _, least in layers) + layers[-1][0][START]
    edits, state = [], START
    for code in codes:
        prices, least = layers.pop()
        step, state = _steps(code, prices, least, layers[-1][0], state)
        edits.append(step)
    edits.append(_steps(None, *layers[0], (0, 0, 0, 0), state)[0])
    return total, "".join(edits)


def _marked(rows: DataFrame) -> DataFrame:
    """Rows with null roles and texts as one space, a digest of the text and its fault but for duplicates."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(" "))
    last = F.substring(F.rtrim(text, F.lit(" \t\n\v\f\r")), -1, 1)
    return rows.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"),
        text.alias("text"), F.unhex(F.md5(text)).alias("digest"),
        F.when(last == "", "blank").when(last.isin(".", "!", "?"), "").otherwise("truncated").alias("fault"))


#: Rows of a conversation by turn, nulls first; those of one turn by role and digest, so copies stand together.
ORDER = ["turn", "role", "digest"]


def _legal_pairs(codes: str) -> int:
    """How many neighbouring rows have roles that may follow each other."""
    roles = codes.translate({ord(c): initial for c, (initial, _) in _CODES.items()})
    return sum(roles.count(pair) for pair in ("su", "ua", "au"))


def _plan(parts: list[dict]) -> tuple:
    """Columns of :func:`repair_plans` behind conv_id for a conversation's parts in order."""
    codes = "".join(p["codes"] for p in parts)
    spans = [p for p in parts if p["low"] is not None]
    # A turn whose rows lie in two parts was counted in both.
    turns = sum(p["turns"] for p in spans) - sum(a["high"] == b["low"] for a, b in zip(spans, spans[1:], strict=False))
    gaps = spans[-1]["high"] - spans[0]["low"] + 1 - turns if spans else 0
    faults = [sum(map(codes.count, FAULTS[f])) for f in ("blank", "duplicate", "truncated")]
    return gaps, *faults, max(len(codes) - 1, 0) - _legal_pairs(codes), *cheapest_edits(codes)


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        plans = [_plan(parts) for parts in batch.column(1).to_pylist()]
        columns = [pa.array([p[i] for p in plans], pa.string() if i == 6 else pa.int64()) for i in range(7)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["conv_id", *PLAN])


PLAN = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]


def _schema(rows: DataFrame, columns: str) -> str:
    return f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, {columns}"


def repair_plans(rows: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation, and how many rows have which fault.

    Takes conv_id, turn, role and text; other columns are ignored.  Rows are taken by turn, nulls
    first.  A row's first fault counts: blank (no character but ASCII white space), duplicate (same
    role and text as an earlier row), truncated (doesn't end with ``.``, ``!`` or ``?``).  Keeping a row costs
    0, changing its role 1, deleting it 2 and inserting an empty message 5; a truncated row that stays
    costs 5 more, blank and duplicate ones have to go.

    Returns conv_id, gaps (turns missing between the smallest and largest), blank, duplicate, truncated,
    illegal (neighbouring rows whose roles may not follow each other), cost and audit (the edits' initials
    in order).  A null role or text counts as one space, and rows without a conv_id are one conversation.
    """
    keys = ["conv_id", "role", "digest"]
    copies = _marked(rows).groupBy(*keys, "turn").agg(F.count(F.lit(1)).alias("copies"), F.first("fault").alias("fault"))
    turn = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    first = copies.groupBy(*keys).agg(F.min(turn).alias("first"))
    same = [F.col(f"c.{k}").eqNullSafe(F.col(f"f.{k}")) for k in keys]
    judged = copies.alias("c").join(first.alias("f"), same).select(
        "c.*", (F.struct(F.col("c.turn").isNotNull().alias("known"), "c.turn") == F.col("f.first")).alias("new"))
    initial = F.substring("role", 1, 1)
    place = F.when(initial.isin("s", "u", "a"), F.instr(F.lit("sua"), initial)).otherwise(4)
    letter = lambda fault: F.substring(F.element_at(F.create_map(*[F.lit(x) for kv in FAULTS.items() for x in kv]), fault), place, 1)
    again = letter(F.when(F.col("fault") == "blank", "blank").otherwise("duplicate"))
    own = F.when(F.col("new"), letter(F.col("fault"))).otherwise(again)
    codes = F.concat(own, F.repeat(again, (F.col("copies") - 1).cast("int")))

    order = [F.asc_nulls_first(c) for c in ("conv_id", *ORDER)]
    parts = judged.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", "turn", codes.alias("codes"), F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"))
    in_order = F.array_sort(F.collect_list(F.struct("at", "codes")))
    parts = parts.groupBy("conv_id", "part").agg(
        F.array_join(F.transform(in_order, lambda x: x.codes), "").alias("codes"),
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("turns"))
    whole = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("part", "codes", "low", "high", "turns"))).alias("parts"))
    return whole.mapInArrow(_solve, _schema(rows, ", ".join(f"{c} {'string' if c == 'audit' else 'long'}" for c in PLAN)))


class _Writer:
    """Applies the edits of one conversation to its rows as they come."""

    def __init__(self, edits: str):
        self.edits, self.at, self.state = edits, 0, START

    def inserted(self) -> Iterator[tuple[str, str]]:
        while self.edits[self.at:self.at + 1] == "I":
            role, self.state = NEXT[self.state]
            self.at += 1
            yield role, ""

    def row(self, role: str, text: str) -> Iterator[tuple[str, str]]:
        """The messages that stand for a row, those inserted before it included."""
        yield from self.inserted()
        edit = self.edits[self.at]
        self.at += 1
        if edit == "D":
            return
        if edit == "K" and self.state == START and role[0] == "s":
            self.state = SYSTEM
        else:
            name, self.state = NEXT[self.state]
            role = name if edit == "R" else role
        yield role, text


def repaired_conversations(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The messages that remain after the edits of :func:`repair_plans`: conv_id, place (from 0), role and text.

    Messages of one conversation come one after another, in order.
    """
    texts = _marked(rows).select("conv_id", *ORDER, "text", F.lit(None).cast("string").alias("audit"))
    heads = plans.select("conv_id", "audit")
    both = texts.unionByName(heads, allowMissingColumns=True)
    in_order = both.repartition("conv_id").sortWithinPartitions(
        F.asc_nulls_first("conv_id"), F.col("audit").isNull(), *[F.asc_nulls_first(c) for c in ORDER])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, conv, place = _Writer(""), None, 0
        for batch in batches:
            out = []
            for conv_id, role, text, audit in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if audit is None:
                    messages = list(writer.row(role, text))
                else:
                    out += [(conv, place + i, *m) for i, m in enumerate(writer.inserted())]
                    writer, conv, place, messages = _Writer(audit), conv_id, 0, []
                out += [(conv, place + i, *m) for i, m in enumerate(messages)]
                place += len(messages)
            yield _messages(out, batch.schema.field(0).type)
        yield _messages([(conv, place + i, *m) for i, m in enumerate(writer.inserted())], pa.int64() if conv is None else pa.scalar(conv).type)

    return in_order.select("conv_id", "role", "text", "audit").mapInArrow(
        write, _schema(rows, "place long, role string, text string"))


def _messages(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (kind, pa.int64(), pa.string(), pa.string()), strict=True)],
                                      ["conv_id", "place", "role", "text"])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(conv_id, SHA-256 of its lines ``role:text``) for conversations whose messages follow one another."""
    conv, digest = None, None
    for batch in batches:
        done = []
        for conv_id, place, role, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if place == 0:
                if digest:
                    done.append((conv, digest.hexdigest()))
                conv, digest = conv_id, hashlib.sha256()
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        kind = batch.schema.field(0).type
        yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], kind), pa.array([d for _, d in done], pa.string())],
                                         ["conv_id", "repaired_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([conv], kind), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])


def repair_digests(rows: DataFrame) -> DataFrame:
    """:func:`repair_plans` with repaired_sha256, that of the repaired lines ``role:text``, joined by newlines."""
    plans = repair_plans(rows).checkpoint()
    hashes = repaired_conversations(rows, plans).mapInArrow(_hashed, _schema(rows, "repaired_sha256 string"))
    return plans.alias("p").join(hashes.alias("h"), F.col("p.conv_id").eqNullSafe(F.col("h.conv_id")), "left").select(
        "p.*", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
