"""Mixes the sources of a corpus by temperature, within a token budget.

Source shares are raised to an exponent between 0 (all sources alike) and 1 (as they are) and
normalised.  The exponent is bisected to reach a target entropy, and raised again where a small
source would be repeated too often.  The weights are then realised without drawing documents at
random: each source is dealt into blocks, and every pass over the source takes its blocks in a new
order, until the source's budget is spent.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from playmart.session import checkpoint_dir
from playmart.sources.tables import table_path

#: Exponents tried at once in a round of the search, and rounds.
_PROBES, _ROUNDS = 32, 6


def words(text: str = "text") -> Column:
    """Words of a text as a token measure that needs no tokenizer."""
    return F.size(F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("long")


def _largest(holds: Callable[[tuple[float, float]], bool], sources: DataFrame, low: float = 0.0, high: float = 1.0) -> float:
    """Largest exponent for which ``holds`` (of the sums of p^a and p^a ln p) is true, if it is for all smaller ones."""
    for _ in range(_ROUNDS):
        tried = [low + (high - low) * i / _PROBES for i in range(_PROBES + 1)]
        sums = sources.agg(*[f for a in tried for f in (F.sum(F.exp(a * F.col("log_share"))),
                                                        F.sum(F.exp(a * F.col("log_share")) * F.col("log_share")))]).first()
        good = [a for i, a in enumerate(tried) if holds((a, sums[2 * i], sums[2 * i + 1]))]
        if not good or good[-1] == high:
            return good[-1] if good else low
        low, high = good[-1], good[-1] + (high - low) / _PROBES
    return low


def source_weights(docs: DataFrame, tokens: Column, source: str = "source", entropy: float = 0.98,
                   max_passes: float = 4.0, budget: int | None = None) -> DataFrame:
    """(source, n_tokens, weight, budget) for every source that has tokens.

    ``entropy`` is the target as a share of its largest value, that of equal weights.  The exponent
    is the largest one that reaches it.  If a source would then need more than ``max_passes`` passes
    to fill its budget, the exponent is the smallest one that avoids this, and the entropy stays
    lower.  ``budget`` is the total in tokens; by default all tokens there are.  Documents without a
    source form a source of their own.
    """
    checkpoint_dir(docs.sparkSession)
    totals = docs.groupBy(F.col(source).alias("source")).agg(F.sum(tokens).alias("n_tokens")).where("n_tokens > 0").checkpoint()
    total, count = totals.agg(F.sum("n_tokens"), F.count("*")).first()
    if not count:
        return totals.withColumns({"weight": F.lit(0.0), "budget": F.lit(0.0)})
    budget = total if budget is None else budget
    shares = totals.withColumn("log_share", F.log(F.col("n_tokens") / total))
    least = shares.agg(F.min("log_share")).first()[0]

    def flat_enough(x: tuple[float, float, float]) -> bool:
        exponent, z, weighted = x
        return math.log(z) - exponent * weighted / z >= entropy * math.log(count) - 1e-12

    def too_often(x: tuple[float, float, float]) -> bool:
        return math.exp((x[0] - 1) * least) / x[1] * budget / total > max_passes

    exponent = _largest(flat_enough, shares)
    if too_often((exponent, *shares.agg(F.sum(F.exp(exponent * F.col("log_share"))), F.lit(0.0)).first())):
        exponent = min(1.0, _largest(too_often, shares, exponent) + (1 - exponent) / _PROBES**_ROUNDS)
    z = shares.agg(F.sum(F.exp(exponent * F.col("log_share")))).first()[0]
    weight = F.exp(exponent * F.col("log_share")) / z
    return shares.select("source", "n_tokens", weight.alias("weight"), (weight * budget).alias("budget"))


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", tokens: Column | None = None,
                blocks: int = 256, seed: int = 0, **target) -> DataFrame:
    """The documents, repeated or left out so that each source fills its budget.

    ``target`` goes to :func:`source_weights`.  Every source is dealt into ``blocks`` blocks by a
    hash of the id.  Full passes take all of them; the last pass takes blocks in its order as long
    as the budget isn't reached, so a source ends less than a block above its budget.

    Returns all columns and mix_pass (from 0) and mix_order: sorted by both, each pass of a source
    is a permutation of its blocks, and sources interleave.  Columns of these names are replaced.
    Documents without tokens appear as often as others of their block.  Repeated rows count as
    rows of their own.
    """
    tokens = words() if tokens is None else tokens
    block = F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id)), F.lit(blocks)).cast("int")
    place = lambda turn, number: F.xxhash64(F.lit(seed), turn, number)
    weights = source_weights(docs, tokens, source, **target)
    held = weights.select(F.col("source").alias("own"), "n_tokens", F.floor(F.col("budget") / F.col("n_tokens")).cast("int").alias("full"),
                          (F.col("budget") % F.col("n_tokens")).alias("rest"))
    sizes = docs.groupBy(F.col(source).alias("source"), block.alias("block")).agg(F.sum(tokens).alias("size"))
    order = W.partitionBy("source").orderBy(place(F.col("full"), F.col("block")), "block")
    passes = (sizes.join(held, F.col("source").eqNullSafe(F.col("own")))
              .withColumn("before", F.sum("size").over(order) - F.col("size"))
              .select(F.col("source").alias("mix_source"), F.col("block").alias("mix_block"),
                      (F.col("full") + F.when(F.col("before") < F.floor("rest"), 1).otherwise(0)).alias("passes")).where("passes > 0"))
    # The given columns travel in a struct, so their names can't clash with those used here.
    given = docs.drop("mix_pass", "mix_order")
    rows = given.select(F.struct("*").alias("row"), F.col(source).alias("source"), block.alias("block"))
    rows = rows.join(passes, F.col("source").eqNullSafe(F.col("mix_source")) & (F.col("block") == F.col("mix_block")))
    dealt = rows.withColumn("mix_pass", F.explode(F.sequence(F.lit(0), F.col("passes") - 1)))
    return dealt.select("row.*", "mix_pass", F.xxhash64(place(F.col("mix_pass"), F.col("block")), F.col("source")).alias("mix_order"))


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents of the mixed corpus, by source, pass and order; texts stay in their table."""
    docs = spark.read.parquet(table_path(source_dir, "documents")).withColumn("n_words", words())
    return mix_sources(docs.select("doc_id", "source", "n_words"), tokens=F.col("n_words"))
