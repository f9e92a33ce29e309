"""Cache keys of the dashboard functions: ``fn:(args):{kwargs}`` as Python prints them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cache_key(fn: str, *args: Column) -> Column:
    """Key of a call ``fn(*args)`` with string arguments and no keyword arguments.

    One argument prints as a one-element tuple, ``('x',)``, as Python does.
    """
    quoted = [F.concat(F.lit("'"), a, F.lit("'")) for a in args]
    if len(quoted) == 1:
        inner = F.concat(quoted[0], F.lit(","))
    else:
        inner = F.concat_ws(", ", *quoted)
    return F.concat(F.lit(f"{fn}:("), inner, F.lit("):{}"))


def team_games_key(team_id: Column, season: Column) -> Column:
    """Key of ``get_team_games(team_id, season)``."""
    return cache_key("get_team_games", team_id, season)
