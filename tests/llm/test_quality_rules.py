"""Text statistics against plain Python, and rules on rows whose labels follow a known rule."""

from __future__ import annotations

import random
import re

from playmart.llm.quality_rules import STATISTICS, judge_quality, learn_rules, with_statistics
from tests.llm.conftest import invented_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    grams = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(8)}
    count = lambda pattern: len(re.findall(pattern, text))
    return (len(words), sum(map(len, words)), count("[#*$%&|<>]"), len(lines) - len(set(lines)), len(covered), count("[A-Z]"), count("[!?]"))


def test_statistics(spark):
    rows = invented_documents(4, 80, 30) + [(9000, "a b " * 9 + "x"), (9001, "#<a> $|%&* \n\n \n#<a>\n#<a>\n \n"), (9002, "😀 é\x0b\x0c\r\x1c x A!?"),
                                            (9003, "one two three four five six seven eight " * 3), (9004, "a " * 8), (9005, "a " * 9)]
    docs = spark.createDataFrame([(a, b, "x") for a, b in rows], "doc_id long, text string, n_words string")
    got = {r.doc_id: tuple(r[c] for c in STATISTICS) for r in with_statistics(docs).collect()}
    assert got == {i: plain(t) for i, t in rows}
    assert with_statistics(docs.where("false")).count() == 0


def test_rules_find_the_labels_again(spark):
    """Invented labels: bad are texts full of symbols, and shouted ones with many marks."""
    rng = random.Random(1)
    rows = []
    for i in range(1200):
        kind = rng.choice(["good", "good", "good", "symbols", "shouted"])
        words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(25, 60))]
        if kind == "symbols":
            words = [w + "#%" for w in words]
        if kind == "shouted":
            words = [w.upper() + "!" for w in words]
        rows.append((i, " ".join(words), None if i % 3 == 0 else int(kind == "good"), kind))
    docs = spark.createDataFrame([(a, b, d) for a, b, _, d in rows], "doc_id long, text string, kept string")
    labels = spark.createDataFrame([(a, c) for a, _, c, _ in rows], "doc_id long, quality int")
    got = {r.doc_id: r.kept for r in judge_quality(docs, labels).collect()}
    unlabelled = [(got[i], kind == "good") for i, _, label, kind in rows if label is None]
    assert sum(a == b for a, b in unlabelled) >= 0.97 * len(unlabelled)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, None), (2, " ".join(map(str, range(30)))), (3, "a b " * 50)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    got = {r.doc_id: (r.base_failed, r.kept) for r in judge_quality(docs, none).collect()}
    assert got == {1: (True, False), 2: (False, True), 3: (True, False)}
    assert learn_rules(with_statistics(docs).selectExpr("*", "false is_bad"), "is_bad", "doc_id") == []
