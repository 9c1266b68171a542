"""Quality rules for documents: text statistics, and a decision list learned from labelled ones.

Everything runs as Spark expressions.  Statistics of a text are array functions over its words.
The learned part is an ordered list of short conjunctions of thresholds, such as
``symbol_share > 0.3 and mean_word > 6``, that can be read, edited and applied as one conditional
expression.  Learning covers the labelled rows rule by rule: a rule grows by the condition that best
separates what is left, and is pruned on rows that it was not grown on.  Only counts by threshold
reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.session import checkpoint_dir
from playmart.sources.tables import table_path

SPACE = r"\x20\x09-\x0D"
#: Words of a window that counts as repeated.
REPEAT = 8
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks"]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _repeat_words(hashes: Column) -> Column:
    """Words covered by windows of REPEAT words that occur more than once; ``hashes`` has one hash a word."""
    grams = F.when(F.size(hashes) >= REPEAT, F.transform(F.sequence(F.lit(1), F.size(hashes) - (REPEAT - 1)),
                                                         lambda i: F.xxhash64(F.slice(hashes, i, REPEAT)))
                   ).otherwise(F.array().cast("array<bigint>"))

    def starts(pairs: Column) -> Column:
        same = lambda pair, other: F.coalesce(pair["h"] == F.get(pairs, other)["h"], F.lit(False))
        return F.array_sort(F.transform(F.filter(F.transform(pairs, lambda pair, i: F.struct(
            (same(pair, i - 1) | same(pair, i + 1)).alias("repeated"), pair["i"].alias("i"))), lambda x: x["repeated"]), lambda x: x["i"]))

    def covered(at: Column) -> Column:
        return F.aggregate(F.transform(at, lambda start, i: F.least(F.lit(REPEAT), F.coalesce(F.get(at, i + 1) - start, F.lit(REPEAT)))),
                           F.lit(0), lambda total, words: total + words)

    pairs = lambda g: F.array_sort(F.transform(g, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return _let(grams, lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), F.lit(0)).otherwise(
        _let(_let(pairs(g), starts), covered)))


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the STATISTICS of every whole text, as long columns; a null text counts as empty.

    n_words: runs without ASCII white space; word_chars: characters in them; n_symbols: characters
    of ``#*$%&|<>``; n_dup_lines: lines with a word that equal an earlier line; n_repeat_words: words
    in windows of eight words that the text has more than once; n_upper: A-Z; n_marks: ``!`` and ``?``.
    Columns of these names are replaced.
    """
    own = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    count = lambda signs: F.length(own) - F.length(F.regexp_replace(own, f"[{signs}]+", ""))
    lines = F.filter(F.split(own, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    words = F.array_remove(F.split(own, f"[{SPACE}]+"), "")
    found = docs.withColumns({
        "n_words": _let(words, lambda w: F.struct(
            F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"),
            _let(F.transform(w, lambda x: F.xxhash64(x)), _repeat_words).alias("repeated"))),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_symbols": count("#*$%&|<>").cast("long"), "n_upper": count("A-Z").cast("long"), "n_marks": count("!?").cast("long"),
    })
    return found.withColumns({"n_words": F.col("n_words.n").cast("long"), "word_chars": F.col("n_words.chars").cast("long"),
                              "n_repeat_words": F.col("n_words.repeated").cast("long")})


def features() -> dict[str, Column]:
    """What rules may look at: statistics for each word or character, so that texts of any length compare."""
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return {"mean_word": share("word_chars", "n_words"), "symbol_share": share("n_symbols", "n_words"),
            "repeat_share": share("n_repeat_words", "n_words"), "dup_line_share": share("n_dup_lines", "n_words"),
            "upper_share": share("n_upper", "word_chars"), "mark_share": share("n_marks", "n_words")}


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = features()[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def _all(rule: Rule) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def rejected(rules: list[Rule]) -> Column:
    """The decision list as one conditional expression over the statistics: the first rule that holds rejects."""
    out = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        out = out.when(_all(rule), F.lit(True))
    return out.otherwise(F.lit(False))


def learn_rules(labelled: DataFrame, bad: str, key: str, max_rules: int = 8, max_conditions: int = 3, cuts: int = 32,
                precision: float = 0.97, least_rows: int = 10) -> list[Rule]:
    """Ordered rules that pick out the ``bad`` rows (a boolean column) of a table with STATISTICS.

    Two thirds of the rows, by a hash of ``key``, grow the rules, the others prune and judge them.  A
    rule is accepted if at least ``least_rows`` rows of the second part match it and at least the
    share ``precision`` of them is bad; the first one that isn't ends the list.  Thresholds lie
    midway between neighbours of ``cuts`` quantiles of each feature.  Without bad or good rows the list is empty.
    """
    columns = features()
    quantiles = labelled.agg(*[F.percentile_approx(c, [i / cuts for i in range(1, cuts)], 10_000).alias(n) for n, c in columns.items()]).first()
    held = {n: sorted(set(quantiles[n] or [])) for n in columns}
    cut = {n: [(a + b) / 2 for a, b in zip(v, v[1:])] for n, v in held.items()}
    bins = [F.struct(F.lit(n).alias("feature"), sum((F.when(c > t, 1).otherwise(0) for t in cut[n]), F.lit(0)).alias("bin"))
            for n, c in columns.items()]
    rows = labelled.select(*STATISTICS, F.col(bad).alias("is_bad"), (F.pmod(F.xxhash64(key), F.lit(3)) < 2).alias("grows"),
                           F.array(*bins).alias("bins")).checkpoint()
    rules: list[Rule] = []
    while len(rules) < max_rules:
        left = rows.where(~rejected(rules))
        rule = _grown(left.where("grows"), cut, max_conditions)
        if not rule:
            break
        tests = left.where("not grows").agg(*[F.count_if(_all(rule[:i]) & (F.col("is_bad") == b)).alias(f"{b}{i}".lower())
                                              for i in range(1, len(rule) + 1) for b in (True, False)]).first()
        value = lambda i: (tests[f"true{i}"] - tests[f"false{i}"]) / max(1, tests[f"true{i}"] + tests[f"false{i}"])
        best = max(range(1, len(rule) + 1), key=lambda i: (value(i), -i))
        hits = tests[f"true{best}"], tests[f"false{best}"]
        if sum(hits) < least_rows or hits[0] < precision * sum(hits):
            break
        rules.append(rule[:best])
    return rules


def _grown(rows: DataFrame, cut: dict[str, list[float]], max_conditions: int) -> Rule:
    """Adds the condition of the largest information gain until only bad rows match or nothing helps."""
    rule: Rule = ()
    while len(rule) < max_conditions:
        counts = rows.where(_all(rule)).select(F.explode("bins").alias("b"), "is_bad").groupBy("b.feature", "b.bin").agg(
            F.count_if("is_bad").alias("bad"), F.count_if(~F.col("is_bad")).alias("good")).collect()
        found: dict[str, dict[int, tuple[int, int]]] = {}
        for r in counts:
            found.setdefault(r.feature, {})[r.bin] = (r.bad, r.good)
        bad, good = (sum(x[i] for x in next(iter(found.values()), {}).values()) for i in (0, 1))
        if not bad or not good:
            break
        best, choice = 1e-9, None
        for feature, by_bin in found.items():
            for place, threshold in enumerate(cut[feature]):
                below = [sum(x[i] for b, x in by_bin.items() if b <= place) for i in (0, 1)]
                for above, (b, g) in ((False, below), (True, (bad - below[0], good - below[1]))):
                    gain = b * (math.log2(b / (b + g)) - math.log2(bad / (bad + good))) if b else 0
                    if gain > best:
                        best, choice = gain, Condition(feature, above, threshold)
        if choice is None:
            break
        rule += (choice,)
    return rule


def judge_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", quality: str = "quality",
                  max_labelled: int = 20_000) -> DataFrame:
    """The documents with STATISTICS, base_failed and kept.

    base_failed: fewer than 20 words, or over 30 % of the words repeated.  kept: false if
    base_failed, else whether no learned rule rejects the document.

    Rules are learned from documents that pass the base and that ``labels`` marks with a quality of 0 (bad) or 1; other and
    missing labels are left out.  ``max_labelled`` bounds the labels used: those with the smallest
    hashes of their ids.  All other work covers all rows.  An empty or null text fails; repeated rows
    get equal verdicts; existing columns of these names are replaced.
    """
    checkpoint_dir(docs.sparkSession)
    known = labels.where(F.col(quality).isin(0, 1)).select(F.col(doc_id).alias(doc_id), (F.col(quality) == 0).alias("is_bad"))
    known = known.orderBy(F.xxhash64(doc_id), doc_id).limit(max_labelled)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    labelled = with_statistics(docs.select(doc_id, text).join(F.broadcast(known), doc_id), text)
    # Stored first, as a filter on statistics would else be computed for all documents before the join.
    labelled = labelled.select(doc_id, *STATISTICS, "is_bad").checkpoint()
    rules = learn_rules(labelled.where(~failed), "is_bad", doc_id)
    return with_statistics(docs, text).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & ~rejected(rules))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules for every document."""
    docs, labels = (spark.read.parquet(table_path(source_dir, name)) for name in ("documents", "labels"))
    return judge_quality(docs.select("doc_id", "text"), labels).select("doc_id", *STATISTICS[:5], "base_failed", "kept")
