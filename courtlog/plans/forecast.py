"""Forecasts of a team's next game, and how good they would have been in past seasons.

An example pairs a game's points with the five means of the games before it. The means leave out
the game itself, so both come from one window and no example is built by a join.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlog.config import FOREST_MAX_DEPTH, FOREST_TREES, MODEL_WINDOW, WINDOW_BLOCK_ROWS
from courtlog.operators.ordering import oldest_first_chunk
from courtlog.operators.rolling import rolling_means
from courtlog.plans.model import FEATURES, arranged, fit_forest
from courtlog.plans.team import FORM_METRICS

#: Means of the games before a game, in the order of :data:`FEATURES`.
_BEFORE = [f"{m}_before" for m in FORM_METRICS]


def _forms(games: DataFrame, block_rows: int) -> DataFrame:
    """Dated games with their trailing means, with and without the game itself."""
    windows = {f: (m, MODEL_WINDOW) for f, m in zip(FEATURES, FORM_METRICS)}
    windows |= {b: (m, MODEL_WINDOW, 1) for b, m in zip(_BEFORE, FORM_METRICS)}
    dated = games.filter(F.col("game_date").isNotNull())
    return rolling_means(
        dated, ["team_id", "season"], oldest_first_chunk("game_date"), [F.col("game_id")], windows, block_rows
    )


def _examples(forms: DataFrame) -> DataFrame:
    """Games with points and five complete means before them; these are the features."""
    known = forms.na.drop("any", subset=["pts", *_BEFORE])
    return known.select(
        "team_id", "season", "game_id", "pts", *[F.col(b).alias(f) for b, f in zip(_BEFORE, FEATURES)]
    )


def next_game_forecast(games: DataFrame, block_rows: int = WINDOW_BLOCK_ROWS) -> DataFrame:
    """Forecast each team season's next game from its latest five-game form, if complete."""
    forms = _forms(games, block_rows)
    examples = _examples(forms).persist(StorageLevel.MEMORY_AND_DISK)
    model = fit_forest(arranged(examples), label="pts")
    examples.unpersist()
    last = forms.groupBy("team_id", "season").agg(F.max(F.struct("pos", "game_id", *FEATURES)).alias("last"))
    latest = last.select("team_id", "season", "last.*").na.drop("any", subset=FEATURES)
    return model.transform(latest).select(
        "team_id", "season", F.col("game_id").alias("last_game_id"), F.col("prediction").alias("predicted_pts")
    )


def forecast_backtest(
    examples: DataFrame, trees: int = FOREST_TREES, max_depth: int = FOREST_MAX_DEPTH
) -> DataFrame | None:
    """Forecasts for every season by a model fitted on the examples of earlier seasons only.

    ``examples`` (see :func:`backtest_examples`) are read for every season and should be stored. The seasons, one
    text each, come to the driver to be taken in order. None if no season has an earlier one.
    """
    seasons = sorted(r.season for r in examples.select("season").distinct().collect() if r.season is not None)
    tested = None
    for earlier, season in zip(seasons, seasons[1:]):
        train = arranged(examples.filter(F.col("season") <= earlier))
        model = fit_forest(train, "pts", trees=trees, max_depth=max_depth)
        scored = model.transform(examples.filter(F.col("season") == season)).select(
            "team_id", "season", "game_id", F.col("pts").alias("actual_pts"),
            F.col("pts_ma_5").alias("baseline_pts"), F.col("prediction").alias("predicted_pts"),
        )
        tested = scored if tested is None else tested.unionByName(scored)
    return tested


def backtest_examples(games: DataFrame, block_rows: int = WINDOW_BLOCK_ROWS) -> DataFrame:
    """One row per game that can be forecast: its points and the five means before it."""
    return _examples(_forms(games, block_rows))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Per season: forecasts, and the mean absolute error of the model and of the five-game mean."""
    off = lambda guess: F.avg(F.abs(F.col("actual_pts") - F.col(guess)))
    return forecasts.groupBy("season").agg(
        F.count(F.lit(1)).alias("games"), off("predicted_pts").alias("model_error"), off("baseline_pts").alias("baseline_error")
    )
