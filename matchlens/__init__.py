"""matchlens: team-game match statistics on Spark.

Ingest nested match documents without duplicates, flatten them to player
rows, cut reproducible stratified splits, train one tier model per game
mode, rank players against peers of their tier, award tags and report on
model quality, all as DataFrame and Structured Streaming operators.
"""

__version__ = "0.1.0"
