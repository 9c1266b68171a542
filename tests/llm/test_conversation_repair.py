"""Conversation repair against a search over all edits, and on odd rows; all messages are made up."""

from __future__ import annotations

import heapq
import random

from pyspark.sql import functions as F

from playmart.llm.conversation_repair import FAULTS, cheapest_edits, repair_digests, repair_plans, repaired_conversations

SCHEMA = "conv_id long, turn int, role string, text string"


def searched(codes: str) -> tuple[int, str]:
    """The first cheapest edits for rows with these letters, by Dijkstra's search."""
    rows = [("sua-"[c.index(x)], fault) for x in codes for fault, c in FAULTS.items() if x in c]
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, i, last = heapq.heappop(heap)
        if (i, last) in seen:
            continue
        seen.add((i, last))
        if i == len(rows) and last in ("", "a"):
            return cost, edits
        role = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 5, edits + "I", i, role))
        if i < len(rows):
            own, fault = rows[i]
            heapq.heappush(heap, (cost + 2, edits + "D", i + 1, last))
            if fault in ("", "truncated"):
                more = cost + 5 * bool(fault)
                heapq.heappush(heap, (more + 1, edits + "R", i + 1, role))
                if own == role or own == "s" and not last:
                    heapq.heappush(heap, (more, edits + "K", i + 1, own))


def test_cheapest_edits_equal_search():
    rng = random.Random(3)
    letters = "".join(FAULTS.values())
    for _ in range(4000):
        codes = "".join(rng.choice(rng.choice(["sua", "ua", letters])) for _ in range(rng.randint(0, 10)))
        assert cheapest_edits(codes) == searched(codes)


def test_faults_and_repairs(spark):
    rows = [
        (1, 0, "system", "Rules."), (1, 1, "user", "Hi."), (1, 3, "assistant", "Yes!"),
        (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 2, "assistant", " \n"), (2, 3, "assistant", "cut off"),
        (3, None, None, None), (3, None, "user", "One."),
        (None, 5, "assistant", "Hi. \n"), (None, 6, "user", "Hi?"),
    ]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({"audit": F.lit(1), "copies": F.lit("x")})
    plans = repair_plans(docs)
    assert {r.conv_id: tuple(r)[1:] for r in plans.collect()} == {
        1: (1, 0, 0, 0, 0, 0, "KKK"), 2: (1, 1, 1, 1, 2, 8, "DDDD"), 3: (0, 1, 0, 0, 1, 4, "DD"), None: (0, 0, 0, 0, 0, 2, "RR")}
    written = [(r.conv_id, r.place, r.role, r.text) for r in repaired_conversations(docs, plans).collect()]
    assert sorted(written, key=str) == sorted([
        (1, 0, "system", "Rules."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Yes!"),
        (None, 0, "user", "Hi. \n"), (None, 1, "assistant", "Hi?")], key=str)
    assert repair_digests(docs.limit(0)).count() == 0


def test_a_long_conversation_is_split_and_stays_in_order(spark):
    rows = [(7, i, ("user", "assistant")[i % 2], f"{i}.") for i in range(3000) if i % 100] + [(7, 50, "user", "ok.")] * 500
    random.Random(1).shuffle(rows)
    plan = repair_plans(spark.createDataFrame(rows, SCHEMA).repartition(9)).first()
    assert plan.gaps == 29 and plan.duplicate == 499 and len(plan.audit) >= len(rows)
    written = repaired_conversations(spark.createDataFrame(rows, SCHEMA), repair_plans(spark.createDataFrame(rows, SCHEMA))).collect()
    assert [r.place for r in written] == list(range(len(written)))
    assert [r.role for r in written] == ["user", "assistant"] * (len(written) // 2)
