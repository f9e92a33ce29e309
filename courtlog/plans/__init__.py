"""Query plans over typed game, scoreboard and cache tables (DataFrame in, DataFrame out),
each with the DuckDB statement that states its result where SQL can."""
