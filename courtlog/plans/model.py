"""Points model: rolling-form features, repeatable split, train-only scaling, forest.

Features are the five-game means of the newest-first frame (``plans.team``). The split
hashes each row's key, so it does not depend on partitioning or input order. Scaling
moments are fitted on training rows only; the fitted scaling is stored as a SQL stage
of the saved ``PipelineModel`` together with the forest, so a reloaded model scales and
predicts exactly as the trained one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlog.config import (
    FOREST_MAX_DEPTH,
    FOREST_PARTITION_ROWS,
    FOREST_PARTITIONS,
    FOREST_PASS_MB,
    FOREST_TREES,
    MIN_GAMES,
    MODEL_FEATURES,
    SEED,
    TEST_SHARE,
    WINDOW_BLOCK_ROWS,
)
from courtlog.plans.team import FORM_METRICS, min_games_gate, newest_first_form
from courtlog.sources.games import CURRENT_TEAM_GAMES_SQL, TEAM_GAME_COLUMNS
from courtlog.storage import path_exists

FEATURES = list(MODEL_FEATURES)
THREE_FEATURES = ["pts_ma_5", "fg_pct_ma_5", "fg3_pct_ma_5"]


class ModelNotFound(RuntimeError):
    """No saved points model at the given path."""


def model_features(games: DataFrame, block_rows: int = WINDOW_BLOCK_ROWS) -> DataFrame:
    """Feature rows: team games with five newest-first means, no null anywhere.

    Keeps ``pos`` (place in the newest-first frame) and the game columns; ``target`` is
    the same game's points.
    """
    form = newest_first_form(games, FORM_METRICS, (5,), block_rows=block_rows)
    kept = form.na.drop("any", subset=TEAM_GAME_COLUMNS + FEATURES)
    return kept.withColumn("target", F.col("pts"))


def ml_features_target(games: DataFrame, block_rows: int = WINDOW_BLOCK_ROWS) -> DataFrame:
    """Three-mean features with points split off as the same row's target."""
    form = newest_first_form(games, ["pts", "fg_pct", "fg3_pct"], (5,), block_rows=block_rows)
    kept = form.na.drop("any", subset=TEAM_GAME_COLUMNS + THREE_FEATURES)
    return kept.select(
        "team_id", "season", "game_id", "game_date", "reb", "ast", *THREE_FEATURES,
        F.col("pts").alias("target"),
    )


def test_flag(seed: int = SEED, share: float = TEST_SHARE) -> Column:
    """True for test rows: a hash of (seed, team_id, game_id) below ``share``."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("team_id"), F.col("game_id")))
    bucket = F.conv(F.substring(h, 1, 8), 16, 10).cast("long")
    return bucket < F.lit(int(share * 2**32))


def with_split(features: DataFrame, seed: int = SEED, share: float = TEST_SHARE) -> DataFrame:
    return features.withColumn("is_test", test_flag(seed, share))


def fit_moments(train: DataFrame, cols: Sequence[str] = FEATURES) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each column over ``train``.

    One aggregate row of 2 numbers per column comes back to the driver.
    """
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = train.agg(*aggs).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def zscores(df: DataFrame, moments: dict[str, tuple[float, float]]) -> DataFrame:
    """Add ``z_<col>`` = (x - mean) / std; null where the std is 0 or unknown."""
    cols = {}
    for c, (m, s) in moments.items():
        if m is None or s is None or s == 0:
            cols[f"z_{c}"] = F.lit(None).cast("double")
        else:
            cols[f"z_{c}"] = (F.col(c) - F.lit(float(m))) / F.lit(float(s))
    return df.withColumns(cols)


def _scaling_stage(moments: dict[str, tuple[float, float]]) -> SQLTransformer:
    """The fitted scaling as a pipeline stage (a constant feature scales to 0)."""
    parts = []
    for c, (m, s) in moments.items():
        if m is None or s is None or s == 0:
            parts.append(f"CAST(0.0 AS DOUBLE) AS z_{c}")
        else:
            parts.append(f"(`{c}` - {float(m)!r}) / {float(s)!r} AS z_{c}")
    return SQLTransformer(statement=f"SELECT *, {', '.join(parts)} FROM __THIS__")


def forest_partitions(rows: int) -> int:
    """Number of partitions to grow a forest of ``rows`` training rows in.

    For every level of the trees, each partition sends statistics of every node, however few of
    its rows are there. These cost more than the rows themselves if partitions are many and small.
    """
    least, most = FOREST_PARTITION_ROWS
    return max(1, min(FOREST_PARTITIONS, rows // least), -(-rows // most))


def arranged(examples: DataFrame) -> DataFrame:
    """``examples`` in partitions and an order that depend on nothing but the rows themselves.

    A forest draws its samples row by row, so the same rows then always give the same model. Rows
    with like features follow each other: they take the same way through each tree, which is then
    still in the processor's cache. ``examples`` are read twice and should be stored or persisted.
    """
    keys = ["season", "team_id", "game_id"]
    dealt = examples.repartition(forest_partitions(examples.count()), *keys)
    return dealt.sortWithinPartitions(*FEATURES, *keys)


def fit_forest(
    train: DataFrame,
    label: str = "target",
    cols: Sequence[str] = FEATURES,
    trees: int = FOREST_TREES,
    seed: int = SEED,
    max_depth: int = FOREST_MAX_DEPTH,
    pass_mb: int = FOREST_PASS_MB,
) -> PipelineModel:
    """Scaling fitted on ``train`` + random forest of ``trees`` trees on all features.

    The training rows are persisted for the fit: moments, split finding and tree
    growing each pass over them, and their plan (windows, joins) runs once. A pass grows only as
    many nodes as have their statistics in ``pass_mb``: every row updates each tree, which is slow
    once they outgrow the processor's cache. The trees are the same for any ``pass_mb``.
    """
    train = train.select(label, *cols).persist(StorageLevel.MEMORY_AND_DISK)
    moments = fit_moments(train, cols)
    assembler = VectorAssembler(inputCols=[f"z_{c}" for c in cols], outputCol="features")
    forest = RandomForestRegressor(
        featuresCol="features", labelCol=label, predictionCol="prediction", numTrees=trees,
        seed=seed, featureSubsetStrategy="all", maxDepth=max_depth, maxMemoryInMB=pass_mb,
    )
    fitted = Pipeline(stages=[_scaling_stage(moments), assembler, forest]).fit(
        train.withColumn(label, F.col(label).cast("double"))
    )
    train.unpersist()
    return fitted


def r2_of(df: DataFrame, truth: str, guess: str) -> Column:
    """Aggregate: 1 - SSE / SST of ``guess`` against ``truth`` (null when SST is 0)."""
    t = F.col(truth).cast("double")
    sse = F.sum((t - F.col(guess)) ** 2)
    sst = F.var_pop(t) * F.count(t)
    return F.when(sst > 0, 1 - sse / sst)


def r2_by_season(features: DataFrame) -> DataFrame:
    """Per season: R² of the five-game mean as a points predictor, and row count."""
    return features.groupBy("season").agg(
        r2_of(features, "target", "pts_ma_5").alias("r2"), F.count(F.lit(1)).alias("rows")
    )


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    if not path_exists(spark, path):
        raise ModelNotFound(f"no saved points model at {path}; run the training job first")
    return PipelineModel.load(path)


def train_and_save(features: DataFrame, path: str) -> tuple[PipelineModel, DataFrame]:
    """Fit on training rows, save, and return the model with a one-row report."""
    split = with_split(features).persist(StorageLevel.MEMORY_AND_DISK)
    train = split.filter(~F.col("is_test"))
    test = split.filter(F.col("is_test"))
    model = fit_forest(arranged(train))
    model.write().overwrite().save(path)
    scored = model.transform(test)
    r2, n_test = scored.agg(r2_of(scored, "target", "prediction"), F.count(F.lit(1))).first()
    report = [(r2, train.count(), n_test)]
    split.unpersist()
    return model, features.sparkSession.createDataFrame(
        report, "r2 double, n_train bigint, n_test bigint"
    )


def latest_predictions(model: PipelineModel, features: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per ``by`` group: the prediction of the row last in newest-first frame order."""
    last = features.groupBy(*by).agg(F.max(F.struct("pos", "game_id", *FEATURES)).alias("l"))
    scored = model.transform(last.select(*by, "l.*"))
    return scored.select(*by, "game_id", F.col("prediction").alias("predicted_pts"))


def delta_vs_mean(predictions: DataFrame, games: DataFrame) -> DataFrame:
    """Predictions next to each team season's mean points and their difference."""
    means = games.groupBy("team_id", "season").agg(F.avg(F.col("pts").cast("double")).alias("mean_pts"))
    both = predictions.join(means, ["team_id", "season"], "inner")
    return both.select(
        "team_id", "season", "predicted_pts", "mean_pts",
        (F.col("predicted_pts") - F.col("mean_pts")).alias("delta"),
    )


def next_game_prediction(
    spark: SparkSession, games: DataFrame, model_path: str, season: str,
    min_games: int = MIN_GAMES,
) -> DataFrame:
    """Gate, features, train when no model exists, predict per team, R² and delta.

    Without a model and without any row to train on there are no predictions.
    """
    in_season = games.filter(F.col("season") == season)
    gated = in_season.join(min_games_gate(in_season, min_games).select("team_id", "season"),
                           ["team_id", "season"], "left_semi")
    features = model_features(gated)
    if path_exists(spark, model_path):
        model, r2 = load_model(spark, model_path), F.lit(None).cast("double")
    elif features.filter(~test_flag()).isEmpty():
        return spark.createDataFrame(
            [], "team_id string, predicted_pts double, mean_pts double, delta double, r2 double"
        )
    else:
        model, report = train_and_save(features, model_path)
        r2 = F.lit(report.first().r2).cast("double")
    preds = latest_predictions(model, features, ["team_id", "season"])
    delta = delta_vs_mean(preds, gated)
    return delta.select("team_id", "predicted_pts", "mean_pts", "delta", r2.alias("r2"))


# ---------------------------------------------------------------------------------------
# DuckDB statements of the same results over the landed tables.

def _with(body: str) -> str:
    from courtlog.plans.team import ROLLING_FORM_SQL

    form = ROLLING_FORM_SQL.split("WITH " + CURRENT_TEAM_GAMES_SQL, 1)[1]
    return ("WITH " + CURRENT_TEAM_GAMES_SQL + ", form AS (" + form + ")"
            + ", feats AS (SELECT f.team_id, f.season, f.game_id, f.pts_ma_5, f.fg_pct_ma_5,"
            " f.fg3_pct_ma_5, f.reb_ma_5, f.ast_ma_5, f.pts AS target"
            " FROM form f JOIN current_team_games g USING (team_id, game_id)"
            " WHERE g.game_date IS NOT NULL AND g.matchup IS NOT NULL AND g.wl IS NOT NULL"
            " AND g.pts IS NOT NULL AND g.reb IS NOT NULL AND g.ast IS NOT NULL"
            " AND g.stl IS NOT NULL AND g.blk IS NOT NULL AND g.fg_pct IS NOT NULL"
            " AND g.fg3_pct IS NOT NULL AND f.pts_ma_5 IS NOT NULL AND f.fg_pct_ma_5 IS NOT NULL"
            " AND f.fg3_pct_ma_5 IS NOT NULL AND f.reb_ma_5 IS NOT NULL"
            " AND f.ast_ma_5 IS NOT NULL)" + body)


MODEL_FEATURES_SQL = _with("""
SELECT team_id, season, game_id, pts_ma_5, fg_pct_ma_5, fg3_pct_ma_5, reb_ma_5, ast_ma_5, target
FROM feats
""")

TRAIN_TEST_SPLIT_SQL = _with("""
SELECT team_id, game_id,
       ('0x' || substr(md5('42:' || team_id || ':' || game_id), 1, 8))::BIGINT < 858993459 AS is_test
FROM feats
""")

ZSCORE_SQL = _with("""
, split AS (
  SELECT *, ('0x' || substr(md5('42:' || team_id || ':' || game_id), 1, 8))::BIGINT < 858993459
            AS is_test
  FROM feats),
m AS (
  SELECT avg(pts_ma_5) m1, stddev_pop(pts_ma_5) s1, avg(fg_pct_ma_5) m2, stddev_pop(fg_pct_ma_5) s2,
         avg(fg3_pct_ma_5) m3, stddev_pop(fg3_pct_ma_5) s3, avg(reb_ma_5) m4, stddev_pop(reb_ma_5) s4,
         avg(ast_ma_5) m5, stddev_pop(ast_ma_5) s5
  FROM split WHERE NOT is_test)
SELECT team_id, game_id, is_test,
       (pts_ma_5 - m1) / nullif(s1, 0) AS z_pts_ma_5, (fg_pct_ma_5 - m2) / nullif(s2, 0) AS z_fg_pct_ma_5,
       (fg3_pct_ma_5 - m3) / nullif(s3, 0) AS z_fg3_pct_ma_5, (reb_ma_5 - m4) / nullif(s4, 0) AS z_reb_ma_5,
       (ast_ma_5 - m5) / nullif(s5, 0) AS z_ast_ma_5
FROM split, m
""")

R2_METRIC_SQL = _with("""
, m AS (SELECT season, avg(target) AS mt FROM feats GROUP BY season)
SELECT season,
       CASE WHEN sum((target - mt) ^ 2) > 0
            THEN 1 - sum((target - pts_ma_5) ^ 2) / sum((target - mt) ^ 2) END AS r2,
       count(*) AS rows
FROM feats JOIN m USING (season) GROUP BY season
""")

ML_FEATURES_TARGET_SQL = """
WITH """ + CURRENT_TEAM_GAMES_SQL + """
, form AS (
  SELECT *,
    CASE WHEN count(pts) OVER w = 5 THEN avg(CAST(pts AS DOUBLE)) OVER w END AS pts_ma_5,
    CASE WHEN count(fg_pct) OVER w = 5 THEN avg(CAST(fg_pct AS DOUBLE)) OVER w END AS fg_pct_ma_5,
    CASE WHEN count(fg3_pct) OVER w = 5 THEN avg(CAST(fg3_pct AS DOUBLE)) OVER w END AS fg3_pct_ma_5
  FROM current_team_games
  WINDOW w AS (PARTITION BY team_id, season ORDER BY game_date DESC NULLS FIRST, game_id
               ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))
SELECT team_id, season, game_id, game_date, reb, ast, pts_ma_5, fg_pct_ma_5, fg3_pct_ma_5,
       pts AS target
FROM form
WHERE game_date IS NOT NULL AND matchup IS NOT NULL AND wl IS NOT NULL AND pts IS NOT NULL
  AND reb IS NOT NULL AND ast IS NOT NULL AND stl IS NOT NULL AND blk IS NOT NULL
  AND fg_pct IS NOT NULL AND fg3_pct IS NOT NULL AND pts_ma_5 IS NOT NULL
  AND fg_pct_ma_5 IS NOT NULL AND fg3_pct_ma_5 IS NOT NULL
"""
