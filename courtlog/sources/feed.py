"""Raw team game-log feed lines: validation, quarantine and tolerant file scans.

A line is good when it is one JSON object (bare ``NaN`` allowed, meaning "no value")
with ``TEAM_ID`` and ``Game_ID`` present and whole 32-bit (or null) counts. Lines are
parsed once into Spark's VARIANT type; every check is a built-in expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlog.functions.parsing import INT32_MAX, INT32_MIN, parse_game_date

# Count fields of a feed line that must hold whole 32-bit numbers (or null).
COUNT_FIELDS = ["PTS", "REB", "AST", "STL", "BLK"]

# Reasons a feed line is quarantined, in the order they are checked.
REASONS = ["unparseable", "missing_key", "bad_type", "out_of_range"]

# The text up to the next bare NaN; quoted text is passed over as a whole.
_BARE_NAN = r'\G((?:[^"N]++|"(?:[^"\\]++|\\.)*+"|N(?!aN))*+)NaN'

GOOD_COLUMNS = ["team_id", "game_id", "game_date", "matchup", "wl", "pts", "reb", "ast", "stl",
                "blk", "fg_pct", "fg3_pct"]


def validate_feed(lines: DataFrame, body: str = "body") -> DataFrame:
    """Add ``reason`` (null when good) and the typed fields of good lines.

    Typed fields: ``team_id`` (TEAM_ID as decimal text), ``game_id``, ``game_date``,
    ``matchup``, ``wl``, 32-bit counts and float percentages; all null on bad lines.
    The checks run in stages (parse, extract, classify, type) so each VARIANT
    expression is evaluated once per line.
    """
    cleaned = F.regexp_replace(F.coalesce(F.col(body), F.lit("")), _BARE_NAN, "$1null")
    # Inside brackets, exactly one value means that nothing stands before or after it.
    listed = F.try_parse_json(F.concat(F.lit("["), cleaned, F.lit("]")))
    d = lines.withColumn("_l", listed)
    only = F.try_variant_get("_l", "$[1]", "variant").isNull()
    d = d.withColumn("_v", F.when(only, F.try_variant_get("_l", "$[0]", "variant")))
    v = F.col("_v")
    extracted = {"_kind": F.schema_of_variant(v)}
    for name in ["TEAM_ID", "Game_ID"] + COUNT_FIELDS:
        extracted[f"_x_{name}"] = F.try_variant_get(v, f"$.{name}", "variant")
    d = d.withColumns(extracted)
    measured = {}
    for name in COUNT_FIELDS:
        x = F.col(f"_x_{name}")
        measured[f"_k_{name}"] = F.schema_of_variant(x)
        measured[f"_d_{name}"] = F.try_variant_get(x, "$", "double")
        measured[f"_p_{name}"] = x.isNotNull() & ~F.is_variant_null(x)
    d = d.withColumns(measured)
    bad_type = F.lit(False)
    out_of_range = F.lit(False)
    for name in COUNT_FIELDS:
        kind, value, present = F.col(f"_k_{name}"), F.col(f"_d_{name}"), F.col(f"_p_{name}")
        numeric = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | (
            kind.startswith("DECIMAL")
        )
        whole = F.coalesce(numeric & (value % 1 == 0), F.lit(False))
        bad_type = bad_type | (present & ~whole)
        out_of_range = out_of_range | (present & whole & ~value.between(INT32_MIN, INT32_MAX))

    def present(name: str) -> Column:
        x = F.col(f"_x_{name}")
        return x.isNotNull() & ~F.is_variant_null(x)

    is_object = F.coalesce(F.col("_kind").startswith("OBJECT"), F.lit(False))
    reason = (
        F.when(~is_object, F.lit(REASONS[0]))
        .when(~(present("TEAM_ID") & present("Game_ID")), F.lit(REASONS[1]))
        .when(F.coalesce(bad_type, F.lit(True)), F.lit(REASONS[2]))
        .when(F.coalesce(out_of_range, F.lit(False)), F.lit(REASONS[3]))
    )
    d = d.withColumn("reason", reason).withColumn("_good", F.col("reason").isNull())
    good = F.col("_good")
    fields = {
        "team_id": F.try_variant_get(v, "$.TEAM_ID", "string"),
        "game_id": F.try_variant_get(v, "$.Game_ID", "string"),
        "game_date": parse_game_date(F.try_variant_get(v, "$.GAME_DATE", "string")),
        "matchup": F.try_variant_get(v, "$.MATCHUP", "string"),
        "wl": F.try_variant_get(v, "$.WL", "string"),
    }
    for name in COUNT_FIELDS:
        fields[name.lower()] = F.col(f"_d_{name}").cast("int")
    for name in ("FG_PCT", "FG3_PCT"):
        fields[name.lower()] = F.try_variant_get(v, f"$.{name}", "float")
    d = d.withColumns({k: F.when(good, e) for k, e in fields.items()})
    helper = [c for c in d.columns if c.startswith("_")]
    return d.drop(*helper)


def quarantine_split(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows typed as team game rows, bad lines with reason and source_file).

    ``checked`` is the result of ``validate_feed``. The season of a good row is that of the
    ``season=`` folder in its source file, its landing time the time it was received.
    """
    season = F.nullif(F.regexp_extract("source_file", "season=([^/]+)", 1), F.lit(""))
    good = checked.filter(F.col("reason").isNull()).select(
        *GOOD_COLUMNS, season.alias("season"), F.col("received_at").alias("landed_at")
    )
    bad = checked.filter(F.col("reason").isNotNull()).select(
        "record_id", "source_file", "received_at", "reason", "body"
    )
    return good, bad


def scan_feed_files(
    spark: SparkSession, paths: str | Sequence[str], strict: bool = False
) -> DataFrame:
    """Read JSON-lines feed files into typed team game rows.

    Tolerant mode skips bad lines and unreadable files and keeps every good row.
    Strict mode fails the read on the first bad line.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if not strict:
        reader = reader.option("ignoreCorruptFiles", "true")
    lines = reader.text(paths if isinstance(paths, str) else list(paths))
    checked = validate_feed(lines, "value")
    ok = F.col("reason").isNull()
    if strict:
        failure = F.raise_error(F.concat(F.lit("bad feed line ("), F.col("reason"), F.lit("): "),
                                         F.substring("value", 1, 200)))
        checked = checked.filter(F.when(ok, F.lit(True)).otherwise(failure.cast("boolean")))
    else:
        checked = checked.filter(ok)
    return checked.select(
        "team_id", "game_id", "game_date", "wl", "pts", "reb",
        F.col("fg_pct").cast("float").alias("fg_pct"), F.col("fg3_pct").cast("float").alias("fg3_pct"),
    )


# DuckDB statement of the validation over the landed ``feed_records``: one row per line
# with its reason (null when good); also the base of the tolerant scan's good rows.
_FEED_CHECKS_SQL = """
WITH cleaned AS (
  SELECT record_id, source_file,
         regexp_replace(coalesce(body, ''), '([:\\[,]\\s*)NaN(\\s*[,}\\]])', '\\1null\\2', 'g') AS j
  FROM feed_records),
parsed AS (
  SELECT record_id, CASE WHEN json_valid(j) AND json_type(j) = 'OBJECT' THEN j END AS j FROM cleaned),
counts AS (
  SELECT record_id, j, unnest(['PTS', 'REB', 'AST', 'STL', 'BLK']) AS f FROM parsed WHERE j IS NOT NULL),
typed AS (
  SELECT record_id, f, json_type(j, '$.' || f) AS t,
         TRY_CAST(json_extract_string(j, '$.' || f) AS DOUBLE) AS v
  FROM counts),
flags AS (
  SELECT record_id,
    bool_or(t IS NOT NULL AND t <> 'NULL' AND NOT (t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND v = floor(v)))
      AS bad_type,
    bool_or(t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND v = floor(v)
            AND NOT v BETWEEN -2147483648 AND 2147483647) AS out_of_range
  FROM typed GROUP BY record_id),
checked AS (
  SELECT p.record_id, p.j,
    CASE WHEN p.j IS NULL THEN 'unparseable'
         WHEN coalesce(json_type(p.j, '$.TEAM_ID'), 'NULL') = 'NULL'
           OR coalesce(json_type(p.j, '$.Game_ID'), 'NULL') = 'NULL' THEN 'missing_key'
         WHEN f.bad_type THEN 'bad_type'
         WHEN f.out_of_range THEN 'out_of_range' END AS reason
  FROM parsed p LEFT JOIN flags f USING (record_id))
"""

FEED_QUARANTINE_SQL = _FEED_CHECKS_SQL + """
SELECT record_id, reason,
       CASE WHEN reason IS NULL THEN json_extract_string(j, '$.TEAM_ID') END AS team_id,
       CASE WHEN reason IS NULL THEN json_extract_string(j, '$.Game_ID') END AS game_id,
       CASE WHEN reason IS NULL THEN CAST(TRY_CAST(json_extract_string(j, '$.PTS') AS DOUBLE) AS INTEGER)
            END AS pts
FROM checked
"""

TOLERANT_SCAN_SQL = _FEED_CHECKS_SQL + """
SELECT json_extract_string(j, '$.TEAM_ID') AS team_id, json_extract_string(j, '$.Game_ID') AS game_id,
       CASE WHEN regexp_full_match(json_extract_string(j, '$.GAME_DATE'), '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}')
            THEN CAST(try_strptime(json_extract_string(j, '$.GAME_DATE'), '%b %d, %Y') AS DATE) END
         AS game_date,
       json_extract_string(j, '$.WL') AS wl,
       CAST(TRY_CAST(json_extract_string(j, '$.PTS') AS DOUBLE) AS INTEGER) AS pts,
       CAST(TRY_CAST(json_extract_string(j, '$.REB') AS DOUBLE) AS INTEGER) AS reb,
       CAST(TRY_CAST(json_extract_string(j, '$.FG_PCT') AS DOUBLE) AS FLOAT) AS fg_pct,
       CAST(TRY_CAST(json_extract_string(j, '$.FG3_PCT') AS DOUBLE) AS FLOAT) AS fg3_pct
FROM checked WHERE reason IS NULL
"""
