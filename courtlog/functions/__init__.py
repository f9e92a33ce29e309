"""Column expressions used across the jobs (all built-in Spark functions, no UDFs)."""

from courtlog.functions.keys import cache_key, team_games_key
from courtlog.functions.parsing import clean_float, parse_game_date, to_int32

__all__ = ["cache_key", "clean_float", "parse_game_date", "team_games_key", "to_int32"]
