"""courtlog: game-log analytics on Spark.

Team and player game logs, rosters, live scoreboards and dashboard cache logs are
read from landed files and processed for all teams, players and seasons at once with
plain DataFrame operations. See the README for the job list.
"""

__all__ = ["config"]
