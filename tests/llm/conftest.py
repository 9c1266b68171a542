"""One Spark session for the corpus operators, and documents that the tests make up."""

from __future__ import annotations

import random

import pytest

from playmart.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=4, shuffle_partitions=4, app="playmart-tests")


def invented_documents(seed: int, count: int = 60, vocabulary: int = 400) -> list[tuple[int, str | None]]:
    """(id, text) rows with copies, shared passages, odd white space, nulls and empty texts; all made up."""
    rng = random.Random(seed)
    words = [rng.choice(["a", "é", "ß9", "Zx", "日本", "the,", "no."]) + str(i) for i in range(vocabulary)]
    passages = [[rng.choice(words) for _ in range(rng.randint(5, 70))] for _ in range(6)]
    rows: list[tuple[int, str | None]] = [(3, None), (5, ""), (8, " \n\t "), (9, "one")]
    for i in range(count):
        text: list[str] = []
        for _ in range(rng.randint(0, 6)):
            text += rng.choice(passages) if rng.random() < 0.5 else [rng.choice(words) for _ in range(rng.randint(1, 40))]
        rows.append((100 + i * 7 % 501, "".join(w + rng.choice([" ", " ", " ", "\n", "  ", "\t"]) for w in text)))
    rows += [(2000 + i, rows[10][1]) for i in range(3)]
    rng.shuffle(rows)
    return rows
