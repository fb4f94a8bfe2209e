"""fulltime: match analytics on Spark.

Turns landed head-to-head match results, bookmaker odds snapshots, fixture lists and odds-page
text into clean match tables, running team-season features, league tables, wide training
tables, outcome models, prediction tables and summary reports. Every step is a DataFrame
plan: window functions carry the season state, hash aggregates keep the latest versions,
and nothing is collected to the driver.
"""

__version__ = "0.1.0"
