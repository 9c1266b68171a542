"""Models learned from the catalogue with Spark ML.

Features of a game are tokens of its known links (``genre:4``, ``tag:31``,
``platform:1``) plus release-date numbers.  Tokens are gathered per game with
one aggregation and vectorised by ``CountVectorizer`` (binary, with a vocabulary
as large as the lookup dimensions); training runs distributed (L-BFGS over
``treeAggregate``).  Train/test splits hash the game id, so they are stable.
The regularisation strength is chosen on a validation split of the training
games (``TrainValidationSplit``): where the links carry no signal the strongest
setting wins and the model falls back to the mean rating or the genre priors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, Window, functions as F, types as T

from playmart.functions.keys import surrogate_key
from playmart.operators.links import GENRE, PLATFORM, TAG, LinkKind, known_links


def link_tokens(stg_games: DataFrame, kinds: list[tuple[LinkKind, DataFrame]]) -> DataFrame:
    """Per game (``game_key``): the distinct tokens of its known links, as an array."""
    parts = []
    for kind, dim in kinds:
        games = stg_games.select(surrogate_key("game_id").alias("game_key"), kind.array_col)
        links = known_links(games, kind, dim, ["game_key"])
        parts.append(links.select("game_key", F.concat(F.lit(f"{kind.name}:"), F.col(kind.id_col).cast("string")).alias("token")))
    tokens = reduce(DataFrame.unionByName, parts)
    return tokens.groupBy("game_key").agg(F.array_sort(F.collect_set("token")).alias("tokens"))


def game_features(stg_games: DataFrame, kinds: list[tuple[LinkKind, DataFrame]]) -> DataFrame:
    """One row per game: id, rating, link tokens (empty when none) and date numbers."""
    base = stg_games.select(surrogate_key("game_id").alias("game_key"), "game_id", "rating", "released", "tba")
    tokens = link_tokens(stg_games, kinds)
    year = F.year("released")
    return base.join(tokens, "game_key", "left").select(
        "game_key", "game_id", "rating",
        F.coalesce("tokens", F.array().cast("array<string>")).alias("tokens"),
        F.coalesce((year - 2000).cast(T.DoubleType()), F.lit(0.0)).alias("year_offset"),
        F.col("released").isNull().cast(T.DoubleType()).alias("undated"),
        F.coalesce(F.col("tba"), F.lit(False)).cast(T.DoubleType()).alias("tba_flag"))


def in_holdout(game_id_col: str = "game_id", percent: int = 20) -> F.Column:
    return F.pmod(F.xxhash64(F.col(game_id_col)), F.lit(100)) < percent


def _vectorizer(lookups: list[DataFrame]) -> list:
    """Stages that turn tokens and date numbers into features, with room for every id of ``lookups``."""
    ids = max(1, sum(lookup.count() for lookup in lookups))
    return [CountVectorizer(inputCol="tokens", outputCol="link_vec", binary=True, vocabSize=ids),
            VectorAssembler(inputCols=["link_vec", "year_offset", "undated", "tba_flag"], outputCol="features")]


REG_GRID = (0.01, 0.1, 1.0, 10.0, 100.0)
GENRE_REG_GRID = (0.01, 0.1, 1.0, 10.0)


def _fit_tuned(features: list, stage, evaluator, regs: tuple, train: DataFrame) -> PipelineModel:
    """``features`` fitted once, then the best ``stage`` over ``regs`` on a validation split.

    The vectors are kept in memory for the fits (every candidate reads them) and released afterwards.
    """
    grid = ParamGridBuilder().addGrid(stage.regParam, list(regs)).build()
    search = TrainValidationSplit(estimator=stage, estimatorParamMaps=grid, evaluator=evaluator,
                                  trainRatio=0.8, seed=7, parallelism=len(regs))
    prepared = Pipeline(stages=features).fit(train)
    kept = [c for c in ("features", "label", "weight") if c in [*train.columns, "features", "label"]]
    vectors = prepared.transform(train).select(kept).persist()
    try:
        return PipelineModel([*prepared.stages, search.fit(vectors).bestModel])
    finally:
        vectors.unpersist()


def rating_model(stg_games: DataFrame, genres: DataFrame, platforms: DataFrame, tags: DataFrame,
                 holdout: bool = False, regs: tuple = REG_GRID):
    """Fits rating ~ links + release date on rated games (rating > 0; 0.00 means unrated).

    With ``holdout`` the games in the hashed 20% hold-out are left out of
    training.  Returns ``(fitted pipeline, feature rows)``.
    """
    feats = game_features(stg_games, [(GENRE, genres), (TAG, tags), (PLATFORM, platforms)])
    rated = feats.where(F.col("rating") > 0).withColumn("label", F.col("rating").cast(T.DoubleType()))
    train = rated.where(~in_holdout()) if holdout else rated
    lr = LinearRegression(featuresCol="features", labelCol="label", elasticNetParam=0.0, maxIter=50)
    model = _fit_tuned(_vectorizer([genres, tags, platforms]), lr, RegressionEvaluator(metricName="rmse"), regs, train)
    return model, feats


def predict_game_rating(stg_games: DataFrame, genres: DataFrame, platforms: DataFrame, tags: DataFrame) -> DataFrame:
    """Predicted user rating of every unrated game (rating NULL or 0.00), clipped to 0-5."""
    model, feats = rating_model(stg_games, genres, platforms, tags)
    unrated = feats.where(F.col("rating").isNull() | (F.col("rating") == 0))
    scored = model.transform(unrated)
    pred = F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(5.0))
    return scored.select("game_id", pred.alias("predicted_rating"))


def genre_model(stg_games: DataFrame, genres: DataFrame, platforms: DataFrame, tags: DataFrame,
                holdout: bool = False, regs: tuple = GENRE_REG_GRID):
    """Fits P(genre | tags, platforms) on (game, genre) pairs of games with genre links.

    Each pair is weighted 1/(number of the game's genres), so every game
    weighs one.  Returns ``(fitted pipeline, feature rows, genre links)``.
    """
    feats = game_features(stg_games, [(TAG, tags), (PLATFORM, platforms)])
    games = stg_games.select(surrogate_key("game_id").alias("game_key"), "genres")
    links = known_links(games, GENRE, genres, ["game_key"]).distinct()
    per_game = Window.partitionBy("game_key")
    labelled = links.withColumn("weight", 1.0 / F.count(F.lit(1)).over(per_game)).join(feats, "game_key")
    labelled = labelled.withColumn("genre_label", F.col("genre_id").cast("string"))
    train = labelled.where(~in_holdout()) if holdout else labelled
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=100,
                            family="multinomial")
    stages = [StringIndexer(inputCol="genre_label", outputCol="label"), *_vectorizer([tags, platforms])]
    evaluator = MulticlassClassificationEvaluator(metricName="logLoss", weightCol="weight")
    return _fit_tuned(stages, lr, evaluator, regs, train), feats, links


def ranked_genres(model, rows: DataFrame, top_k: int) -> DataFrame:
    """The ``top_k`` most probable genres of each row, with probabilities and ranks."""
    labels = model.stages[0].labels
    scored = model.transform(rows).select("game_id", vector_to_array("probability").alias("p"))
    ids = F.array(*[F.lit(int(v)) for v in labels])
    exploded = scored.select("game_id", F.posexplode("p").alias("i", "probability"))
    exploded = exploded.withColumn("genre_id", ids[F.col("i")].cast(T.LongType()))
    w = F.row_number().over(Window.partitionBy("game_id").orderBy(F.col("probability").desc(), "genre_id"))
    return exploded.withColumn("rank", w.cast(T.IntegerType())).where(F.col("rank") <= top_k).drop("i")


def predict_genre_from_tags(stg_games: DataFrame, genres: DataFrame, platforms: DataFrame, tags: DataFrame,
                            top_k: int = 3) -> DataFrame:
    """Suggested genres for games without genre links: the ``top_k`` most probable, ranked."""
    model, feats, links = genre_model(stg_games, genres, platforms, tags)
    unlinked = feats.join(links.select("game_key").distinct(), "game_key", "left_anti")
    out = ranked_genres(model, unlinked, top_k)
    return out.join(genres, "genre_id").select("game_id", "rank", "genre_id", "genre_name", "probability")
