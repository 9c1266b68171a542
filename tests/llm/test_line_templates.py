"""Recurring lines with and without variable fields; all text is made up."""

from __future__ import annotations

import random

from playmart.llm.line_templates import drop_template_lines


def test_lines_of_recurring_templates_go(spark):
    rng = random.Random(4)
    prose = lambda: " ".join(f"{rng.choice('abcdefgh')}{rng.choice('xyzuvw')}{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" for _ in range(12))
    rows, kept = [], {}
    for i in range(30):
        own = [prose(), prose()]
        lines = [own[0], f"Page {i} of 30", "All rights  reserved", "", own[1], f"Posted in the forum by {chr(97 + i % 26)}{chr(98 + i // 26)}x"]
        if i < 5:
            lines.append("seen a few times only")
            own.append("seen a few times only")
        rows.append((100 - i, "\n".join(lines), "x"))
        kept[100 - i] = own
    rows += [(500, None, "x"), (501, "", "x"), (502, "\n\n", "x"), (None, "Page 1 of 30", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines string")
    got = {r.row.doc_id: r for r in drop_template_lines(docs, min_docs=10).collect()}
    assert len(got) == len(rows)
    for i, lines in kept.items():
        text = next(t for d, t, _ in rows if d == i)
        assert got[i].n_lines == 5 + (i > 95)
        if i == 71:  # the smallest id keeps everything
            assert got[i].text == text and got[i].n_dropped == 0
        else:
            assert [x for x in got[i].text.split("\n") if x] == lines and got[i].n_dropped == 3
        assert got[i].row.n_lines == "x"
    assert (got[500].text or "", got[501].text, got[502].text, got[None].text) == ("", "", "\n\n", "Page 1 of 30")


def test_long_lines_go_from_the_second_document_on(spark):
    """Made-up texts: a long line in two documents, a short one, and rows of a table with other numbers."""
    long = "the quick brown fox jumps over the lazy dog and then sleeps until noon"
    texts = {4: f"{long}\nshort line of two\n1 2 3 4 5 6 7 8 9 10 11 12", 7: f"own\n{long}\nshort line of two\n2 3 4 5 6 7 8 9 10 11 12 13"}
    rows = drop_template_lines(spark.createDataFrame([(7, texts[7]), (4, texts[4]), (7, texts[7])], "doc_id long, text string")).collect()
    assert sorted((r.row.doc_id, r.text, r.n_dropped) for r in rows) == [(4, texts[4], 0)] + [(7, texts[7].replace(f"{long}\n", ""), 1)] * 2


def test_empty_table(spark):
    assert drop_template_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
