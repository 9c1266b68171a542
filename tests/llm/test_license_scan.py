"""Licence phrases and notices, against plain set arithmetic on every block."""

from __future__ import annotations

import math
import random
import re

from playmart.llm.license_scan import PHRASES, TEMPLATES, scan_licenses

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def plain(text: str | None, step: int = 32, threshold: float = 0.8) -> tuple:
    words = WORD.findall((text or "").translate(LOWER))
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    labels, score = {label for _, label in found}, float(bool(found))
    for start in range(-step, len(words), step):
        block = set(words[max(start, 0):start + 2 * step])
        for template, label in TEMPLATES.items():
            shared = len(block & set(template.split()))
            if shared >= math.ceil(threshold * len(set(template.split())) - 1e-9):
                labels.add(label)
                score = max(score, shared / len(set(template.split())))
    places = [i for i, _ in found]
    return (len(words), len(found), min(places, default=None), max(places, default=None),
            ",".join(sorted({label for _, label in found})), ",".join(sorted(labels)), score)


def test_same_as_plain_search(spark):
    rng = random.Random(5)
    parts = list(PHRASES) + list(TEMPLATES)
    texts = [None, "", "CC BY", "cc", "Mit", "license", "mıt license MIT-License", "Licensed under CC BY-NC 4.0."]
    for _ in range(150):
        words: list[str] = []
        for _ in range(rng.randint(1, 5)):
            own = rng.choice(parts).split()
            if rng.random() < 0.5:
                own = [w for w in own if rng.random() < 0.85]
            words += own + [rng.choice(["the", "of", "é", "w7", "license", "by"]) for _ in range(rng.randint(0, 50))]
        texts.append("".join(rng.choice([w, w.upper()]) + rng.choice([" ", "-", "\n", ", "]) for w in words))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    got = {r.doc_id: tuple(r)[1:] for r in scan_licenses(docs).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}
    assert scan_licenses(docs.where("false")).count() == 0
