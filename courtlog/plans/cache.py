"""Dashboard result cache as tables: snapshots with expiry and the access log.

A snapshot row stores one cached frame as a column-oriented JSON payload
(``{"COL": [v0, v1, ...], ...}``) under a key ``fn:(args):{kwargs}`` with an expiry.
The store is a table, lookups are filters on ``expires_at > as_of`` (strict), and the
panel counters are aggregates of the access log.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlog.config import STATS_TTL_SECONDS
from courtlog.functions.keys import team_games_key
from courtlog.operators.asof import newest_before
from courtlog.operators.latest import latest_per_key
from courtlog.operators.ordering import newest_first_chunk, ordered_position
from courtlog.storage import next_version, read_current

SNAPSHOT_COLUMNS = ["key", "payload", "written_at", "expires_at"]

# Newest write wins; equal write times keep the smallest payload.
_NEWEST_WRITE = [("written_at", True), ("payload", False)]

# Columns of a cached team-games frame: payload name and source column, in frame order.
TEAM_GAMES_FRAME = [
    ("GAME_ID", "game_id"), ("GAME_DATE", "game_date"), ("SEASON", "season"),
    ("MATCHUP", "matchup"), ("WL", "wl"), ("PTS", "pts"), ("REB", "reb"), ("AST", "ast"),
    ("STL", "stl"), ("BLK", "blk"), ("FG_PCT", "fg_pct"), ("FG3_PCT", "fg3_pct"),
]

Time = datetime | Column


def latest_time(df: DataFrame, col: str) -> Column:
    """The greatest ``col`` of ``df`` as a scalar subquery: the default "now" of a log."""
    return df.agg(F.max(col)).scalar()


def latest_unexpired(snapshots: DataFrame, as_of: Time) -> DataFrame:
    """Per key, the newest snapshot written by ``as_of`` and still valid after it."""
    valid = snapshots.filter((F.col("written_at") <= as_of) & (F.col("expires_at") > as_of))
    return newest_writes(valid)


def _stored(snapshots: DataFrame) -> DataFrame:
    """Snapshot columns, with the page offset ``first_row`` where the store has one."""
    paged = ["first_row"] if "first_row" in snapshots.columns else []
    return snapshots.select(*SNAPSHOT_COLUMNS, *paged)


def newest_writes(snapshots: DataFrame) -> DataFrame:
    """Per key the newest write: one row, or all of its pages in a store with pages."""
    rows = _stored(snapshots)
    if "first_row" not in rows.columns:
        return latest_per_key(rows, ["key"], _NEWEST_WRITE)
    pages = latest_per_key(rows, ["key", "first_row"], _NEWEST_WRITE)
    newest = rows.groupBy("key").agg(F.max("written_at").alias("written_at"))
    return pages.join(newest, ["key", "written_at"], "left_semi")


def merge_snapshots(store: DataFrame, batch: DataFrame) -> DataFrame:
    """Store after writing ``batch``: per key the newest write over both, with all its pages."""
    both = _stored(store).unionByName(_stored(batch), allowMissingColumns=True)
    if "first_row" in both.columns:
        both = both.fillna(0, ["first_row"])
    return newest_writes(both)


def expire_sweep(snapshots: DataFrame, as_of: Time) -> DataFrame:
    """Snapshots still valid after ``as_of``; repeats are kept."""
    return snapshots.filter(F.col("expires_at") > as_of).transform(_stored)


def decode_payloads(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split snapshots into decoded cells and quarantined payloads.

    Cells: one row per (key, written_at, row_no, column) with the element as compact
    JSON text. A payload is valid when it is a JSON object of arrays of equal length;
    the others go to quarantine with their key and a reason.
    """
    if "first_row" not in snapshots.columns:
        snapshots = snapshots.withColumn("first_row", F.lit(0).cast("long"))
    # Inside brackets, text before or after the object makes the whole line invalid.
    listed = F.concat(F.lit("["), "payload", F.lit("]"))
    frames = F.from_json(listed, "array<map<string, array<variant>>>")
    texts = F.from_json(listed, "array<map<string, array<string>>>")
    frame = F.when(F.size(frames) == 1, F.get(frames, F.lit(0)))
    lengths = F.array_distinct(F.transform(F.map_values(F.col("frame")), lambda a: F.size(a)))
    checked = snapshots.select(
        "key", "payload", "written_at", "first_row", frame.alias("frame"),
        F.get(texts, F.lit(0)).alias("texts"),
    ).withColumn(
        "reason",
        F.when(F.col("frame").isNull(), F.lit("invalid_json"))
        .when(F.size(lengths) > 1, F.lit("ragged")),
    )
    good = checked.filter(F.col("reason").isNull())
    cols = good.select(
        "key", "written_at", "first_row", "texts", F.explode("frame").alias("column", "values")
    ).withColumn("texts", F.col("texts")[F.col("column")])
    cells = cols.select(
        "key", "written_at", "first_row", "column", "texts", F.posexplode("values").alias("row_no", "v")
    ).select(
        "key", "written_at", (F.col("first_row") + F.col("row_no")).cast("int").alias("row_no"),
        "column",
        # A number keeps the digits it was written with, as 43.0; VARIANT would shorten it.
        F.when(F.schema_of_variant("v").rlike("INT|DECIMAL|DOUBLE|FLOAT"), F.get("texts", F.col("row_no")))
        .otherwise(F.to_json("v")).alias("value"),
    )
    quarantine = checked.filter(F.col("reason").isNotNull()).select(
        "key", "written_at", "reason", "payload"
    )
    return cells, quarantine


def encode_team_games(
    games: DataFrame,
    written_at: Time,
    ttl_seconds: int = STATS_TTL_SECONDS,
    page_rows: int = 1000,
) -> DataFrame:
    """Snapshot rows of ``get_team_games(team, season)`` for every team season.

    A frame is the team season's current games newest first. It is stored in pages of
    at most ``page_rows`` rows; ``first_row`` is the frame row number of a page's first
    row. No snapshot row, and no task building one, holds an unbounded frame.
    """
    ranked = ordered_position(
        games, ["team_id", "season"], newest_first_chunk("game_date"), [F.col("game_id")]
    )
    ranked = ranked.withColumn("page", F.floor((F.col("pos") - 1) / page_rows).cast("long"))
    row = F.struct(
        F.col("pos"),
        *[(F.date_format(c, "yyyy-MM-dd") if c == "game_date" else F.col(c)).alias(name)
          for name, c in TEAM_GAMES_FRAME],
    )
    pages = ranked.groupBy("team_id", "season", "page").agg(
        F.array_sort(F.collect_list(row)).alias("rows")
    )
    payload = F.to_json(
        F.struct(*[F.transform("rows", _field_of(name)).alias(name) for name, _ in TEAM_GAMES_FRAME])
    )
    written = F.lit(written_at) if isinstance(written_at, datetime) else written_at
    return pages.select(
        team_games_key(F.col("team_id"), F.col("season")).alias("key"),
        (F.col("page") * page_rows).alias("first_row"),
        payload.alias("payload"),
        written.cast("timestamp").alias("written_at"),
        (written.cast("timestamp") + F.make_interval(secs=F.lit(ttl_seconds))).alias("expires_at"),
    )


def _field_of(name: str):
    return lambda r: r[name]


def hit_rate(access: DataFrame) -> DataFrame:
    """Per cached function: hits, misses, hit rate in percent and source calls."""
    once = access.distinct()
    counts = once.groupBy("fn").agg(
        F.count(F.when(F.col("hit"), 1)).alias("hits"),
        F.count(F.when(~F.col("hit"), 1)).alias("misses"),
    )
    return counts.select("fn", "hits", "misses", _rate().alias("hit_rate"),
                         F.col("misses").alias("api_calls"))


def _rate() -> Column:
    total = F.col("hits") + F.col("misses")
    return F.when(total > 0, F.col("hits") * 100.0 / total).otherwise(F.lit(0.0))


def call_latency(access: DataFrame) -> DataFrame:
    """Per cached function, over source calls (misses): count, mean and max seconds."""
    misses = access.distinct().filter(~F.col("hit"))
    return misses.groupBy("fn").agg(
        F.count(F.lit(1)).alias("calls"),
        F.avg("seconds").alias("avg_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


def snapshot_write_load(snapshots: DataFrame) -> DataFrame:
    """Per cached function and UTC day: writes, their payload bytes, and snapshots that expire."""
    fn = F.substring_index("key", ":", 1).alias("fn")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    day = lambda c: F.to_date(F.to_utc_timestamp(c, F.current_timezone()))
    both = F.array(
        F.struct(day("written_at").alias("day"), one.alias("w"), F.octet_length("payload").cast("long").alias("b"), none.alias("e")),
        F.struct(day("expires_at").alias("day"), none.alias("w"), none.alias("b"), one.alias("e")),
    )
    rows = snapshots.select(fn, F.inline(both))
    return rows.groupBy("fn", "day").agg(
        F.sum("w").alias("writes"), F.sum("b").alias("payload_bytes"), F.sum("e").alias("expiring")
    )


def stale_cache_hits(access: DataFrame, landed: DataFrame) -> DataFrame:
    """Per key of the team-games function: hits, those of unknown age, stale ones and the oldest age.

    A hit serves what the latest miss of its key before it computed. It is stale if a row of the
    key's team and season landed in between (``landed``: raw team rows). Keys that name no team
    do not count; keys without a season mean all of them.
    """
    quoted = F.regexp_extract_all("key", F.lit("'([^']*)'"), 1)
    calls = access.filter(F.col("fn") == "get_team_games").distinct().select(
        "key", "hit", F.col("ts").alias("at"), F.get(quoted, F.lit(0)).alias("team_id"),
        F.coalesce(F.get(quoted, F.lit(1)), F.lit("")).alias("season"), (F.size(quoted) < 2).alias("every"),
    ).filter(F.col("team_id").isNotNull())
    served = newest_before(calls.filter("hit"), calls.filter("not hit"), ["key"], "at", "computed_at")
    scopes = F.array(
        F.struct(F.col("season").alias("scope"), F.lit(False).alias("every")),
        F.struct(F.lit("").alias("scope"), F.lit(True).alias("every")),
    )
    landings = landed.select("team_id", F.col("landed_at").alias("at"), F.inline(scopes)).withColumnRenamed("scope", "season")
    dated = newest_before(served, landings, ["team_id", "season", "every"], "at", "landed_at", inclusive=True)
    age = (F.unix_micros("at") - F.unix_micros("computed_at")) / 1e6
    return dated.groupBy("key").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("computed_at").isNull()).alias("unknown_hits"),
        F.count_if(F.col("landed_at") > F.col("computed_at")).alias("stale_hits"),
        F.max(age).alias("max_age_seconds"),
    )


def cache_stats(access: DataFrame, snapshots: DataFrame, as_of: Time) -> DataFrame:
    """One-row cache panel at ``as_of``: counters of the access log and live keys."""
    seen = access.filter(F.col("ts") <= as_of).distinct()
    live = snapshots.filter((F.col("written_at") <= as_of) & (F.col("expires_at") > as_of))
    size = live.agg(F.count_distinct("key")).scalar()
    counts = seen.agg(
        F.count(F.when(F.col("hit"), 1)).alias("hits"),
        F.count(F.when(~F.col("hit"), 1)).alias("misses"),
    )
    return counts.select(
        "hits", "misses", _rate().alias("hit_rate"), F.col("misses").alias("api_calls"),
        size.cast("long").alias("cache_size"),
    )


# ---------------------------------------------------------------------------------------
# DuckDB statements of the same results over the landed tables; as_of defaults to the
# newest time of the table read (the newest write, or the newest access).

LATEST_UNEXPIRED_SQL = """
WITH t AS (SELECT max(written_at) AS as_of FROM cache_snapshot),
valid AS (
  SELECT s.*, row_number() OVER (PARTITION BY key ORDER BY written_at DESC, payload) AS rn
  FROM cache_snapshot s, t WHERE written_at <= t.as_of AND expires_at > t.as_of)
SELECT key, payload, written_at, expires_at FROM valid WHERE rn = 1
"""

SNAPSHOT_EXPIRE_SWEEP_SQL = """
SELECT key, payload, written_at, expires_at FROM cache_snapshot
WHERE expires_at > (SELECT max(written_at) FROM cache_snapshot)
"""

SNAPSHOT_UPSERT_SQL = """
SELECT key, payload, written_at, expires_at FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY written_at DESC, payload) AS rn
  FROM cache_snapshot)
WHERE rn = 1
"""

SNAPSHOT_WRITE_LOAD_SQL = """
SELECT fn, day, sum(w)::BIGINT AS writes, sum(b)::BIGINT AS payload_bytes, sum(e)::BIGINT AS expiring
FROM (SELECT split_part(key, ':', 1) AS fn, CAST(written_at AS DATE) AS day, 1 AS w, strlen(payload) AS b, 0 AS e
      FROM cache_snapshot
      UNION ALL SELECT split_part(key, ':', 1), CAST(expires_at AS DATE), 0, 0, 1 FROM cache_snapshot)
GROUP BY fn, day
"""

HIT_RATE_SQL = """
WITH once AS (SELECT DISTINCT * FROM cache_access),
c AS (SELECT fn, count(*) FILTER (WHERE hit) AS hits, count(*) FILTER (WHERE NOT hit) AS misses
      FROM once GROUP BY fn)
SELECT fn, hits, misses,
       CASE WHEN hits + misses > 0 THEN hits * 100.0 / (hits + misses) ELSE 0.0 END AS hit_rate,
       misses AS api_calls
FROM c
"""

CALL_LATENCY_SQL = """
SELECT fn, count(*) AS calls, avg(seconds) AS avg_seconds, max(seconds) AS max_seconds
FROM (SELECT DISTINCT * FROM cache_access) WHERE NOT hit GROUP BY fn
"""

STALE_CACHE_HITS_SQL = """
WITH calls AS (
  SELECT DISTINCT *, regexp_extract_all(key, '''([^'']*)''', 1) AS q
  FROM cache_access WHERE fn = 'get_team_games'),
hits AS (
  SELECT key, hit, seconds, ts, q,
         (SELECT max(m.ts) FROM calls m WHERE m.key = h.key AND NOT m.hit AND m.ts < h.ts) AS computed_at
  FROM calls h WHERE hit AND len(q) > 0),
aged AS (
  SELECT *, EXISTS (SELECT 1 FROM team_game_log l WHERE l.team_id = q[1] AND (len(q) < 2 OR l.season = q[2])
                    AND l.landed_at > computed_at AND l.landed_at <= ts) AS stale
  FROM hits)
SELECT key, count(*) AS hits, count(*) FILTER (WHERE computed_at IS NULL) AS unknown_hits,
       count(*) FILTER (WHERE stale) AS stale_hits,
       max(epoch_us(ts) - epoch_us(computed_at)) / 1e6 AS max_age_seconds
FROM aged GROUP BY key
"""

CACHE_STATS_SQL = """
WITH t AS (SELECT max(ts) AS as_of FROM cache_access),
once AS (SELECT DISTINCT a.* FROM cache_access a, t WHERE a.ts <= t.as_of),
c AS (SELECT count(*) FILTER (WHERE hit) AS hits, count(*) FILTER (WHERE NOT hit) AS misses
      FROM once)
SELECT hits, misses,
       CASE WHEN hits + misses > 0 THEN hits * 100.0 / (hits + misses) ELSE 0.0 END AS hit_rate,
       misses AS api_calls,
       (SELECT count(DISTINCT key) FROM cache_snapshot, t
        WHERE written_at <= t.as_of AND expires_at > t.as_of) AS cache_size
FROM c
"""


def upsert_snapshots(spark, path: str, batch: DataFrame) -> None:
    """Write ``batch`` into the snapshot store at ``path``: the newest write of a key wins.

    The merged store becomes the store's next version, so a failed write loses nothing.
    """
    store = read_current(spark, path)
    merged = newest_writes(batch) if store is None else merge_snapshots(store, batch)
    merged.write.parquet(next_version(spark, path))


def sweep_store(spark, path: str, as_of: Time) -> None:
    """Rewrite the snapshot store at ``path`` without the snapshots expired at ``as_of``."""
    store = read_current(spark, path)
    if store is not None:
        expire_sweep(store, as_of).write.parquet(next_version(spark, path))
