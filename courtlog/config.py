"""Defaults shared by the jobs. Every one of them is also a function parameter."""

# Seasons the dashboards cover, oldest first.
SEASONS = ("2018-19", "2019-20", "2020-21", "2021-22", "2022-23", "2023-24", "2024-25")

# The current season: the one the prediction job works on by default.
CURRENT_SEASON = "2024-25"

# The followed club: the team the dashboards open on.
FOLLOWED_TEAM_ID = "7000000001"

# Rolling-mean window lengths: the model window and the short / medium / long chart windows.
MODEL_WINDOW = 5
WINDOW_SIZES = (5, 10, 20)

# A team-season needs at least this many games before the prediction job uses it.
MIN_GAMES = 10

# Cache lifetimes in seconds: stats results and live-game results.
STATS_TTL_SECONDS = 3600
LIVE_TTL_SECONDS = 60

# Points model: forest size, seed and held-out share.
FOREST_TREES = 100
FOREST_MAX_DEPTH = 10
SEED = 42
TEST_SHARE = 0.2

# Training rows are dealt to at most FOREST_PARTITIONS partitions of at least the first number of
# rows; more partitions are made only to keep each below the second.
FOREST_PARTITION_ROWS = (50_000, 500_000)
FOREST_PARTITIONS = 24

# Statistics of tree nodes that one pass over the training rows collects, in MB per task. Small
# enough for the processor's cache; it decides how often rows are read, never what trees are grown.
FOREST_PASS_MB = 16

# Feature columns of the points model, in model order.
MODEL_FEATURES = ("pts_ma_5", "fg_pct_ma_5", "fg3_pct_ma_5", "reb_ma_5", "ast_ma_5")

# Largest number of rows one window task orders at once; longer series are cut into
# blocks of this many rows and stitched with a halo (see operators.rolling).
WINDOW_BLOCK_ROWS = 200_000
