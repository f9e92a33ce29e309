"""Declared schemas of the landed tables. Reads never infer a schema."""

from pyspark.sql import types as T

TEAM_GAME_LOG = T.StructType(
    [
        T.StructField("team_id", T.StringType()),
        T.StructField("game_id", T.StringType()),
        T.StructField("game_date", T.StringType()),
        T.StructField("season", T.StringType()),
        T.StructField("matchup", T.StringType()),
        T.StructField("wl", T.StringType()),
        T.StructField("pts", T.LongType()),
        T.StructField("reb", T.LongType()),
        T.StructField("ast", T.LongType()),
        T.StructField("stl", T.LongType()),
        T.StructField("blk", T.LongType()),
        T.StructField("fg_pct", T.DoubleType()),
        T.StructField("fg3_pct", T.DoubleType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

PLAYER_GAME_LOG = T.StructType(
    [
        T.StructField("player_id", T.LongType()),
        T.StructField("game_id", T.StringType()),
        T.StructField("team_id", T.StringType()),
        T.StructField("game_date", T.StringType()),
        T.StructField("season", T.StringType()),
        T.StructField("matchup", T.StringType()),
        T.StructField("wl", T.StringType()),
        T.StructField("min", T.LongType()),
        T.StructField("pts", T.LongType()),
        T.StructField("reb", T.LongType()),
        T.StructField("ast", T.LongType()),
        T.StructField("stl", T.LongType()),
        T.StructField("blk", T.LongType()),
        T.StructField("tov", T.LongType()),
        T.StructField("pf", T.LongType()),
        T.StructField("fg_pct", T.DoubleType()),
        T.StructField("fg3_pct", T.DoubleType()),
        T.StructField("ft_pct", T.DoubleType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

ROSTER = T.StructType(
    [
        T.StructField("player_id", T.LongType()),
        T.StructField("player", T.StringType()),
        T.StructField("team_id", T.StringType()),
        T.StructField("position", T.StringType()),
        T.StructField("jersey", T.StringType()),
        T.StructField("birth_date", T.DateType()),
    ]
)

TEAMS = T.StructType(
    [
        T.StructField("team_id", T.StringType()),
        T.StructField("abbreviation", T.StringType()),
        T.StructField("team_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("league_id", T.StringType()),
    ]
)

_SIDE = T.StructType(
    [
        T.StructField("teamId", T.LongType()),
        T.StructField("teamName", T.StringType()),
        T.StructField("score", T.IntegerType()),
    ]
)

SCOREBOARD_GAME = T.StructType(
    [
        T.StructField("gameId", T.StringType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("gameClock", T.StringType()),
        T.StructField("gameStatus", T.StringType()),
        T.StructField("homeTeam", _SIDE),
        T.StructField("awayTeam", _SIDE),
    ]
)

SCOREBOARD_POLLS = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("games", T.ArrayType(SCOREBOARD_GAME)),
    ]
)

CACHE_ACCESS = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("fn", T.StringType()),
        T.StructField("hit", T.BooleanType()),
        T.StructField("seconds", T.DoubleType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

CACHE_SNAPSHOT = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("expires_at", T.TimestampType()),
    ]
)

FEED_RECORDS = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

PAGE_CRAWLS = T.StructType(
    [
        T.StructField("crawl_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("location", T.StringType()),
        T.StructField("html", T.StringType()),
    ]
)

BY_NAME = {
    "team_game_log": TEAM_GAME_LOG,
    "player_game_log": PLAYER_GAME_LOG,
    "roster": ROSTER,
    "teams": TEAMS,
    "scoreboard_polls": SCOREBOARD_POLLS,
    "cache_access": CACHE_ACCESS,
    "cache_snapshot": CACHE_SNAPSHOT,
    "feed_records": FEED_RECORDS,
    "page_crawls": PAGE_CRAWLS,
}
