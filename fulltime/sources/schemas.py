"""Explicit schemas of the landed tables; nothing is inferred at read time."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TS = TimestampNTZType()


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


COMPETITIONS = _schema(
    ("competition_id", LongType()), ("name", StringType()), ("country", StringType()), ("first_season", IntegerType())
)

TEAM_ALIASES = _schema(("alias_name", StringType()), ("competition_id", LongType()), ("team_name", StringType()))

MATCH_RESULTS = _schema(
    ("match_id", LongType()),
    ("competition_id", LongType()),
    ("home_team", StringType()),
    ("home_odds", DoubleType()),
    ("home_score", DoubleType()),
    ("away_team", StringType()),
    ("away_odds", DoubleType()),
    ("away_score", DoubleType()),
    ("match_date", TS),
    ("kickoff_local", TS),
    ("play_off", StringType()),
    ("over_time", StringType()),
    ("updated_at", TS),
)

ODDS_SNAPSHOTS = _schema(
    ("scrape_date", TS),
    ("competition_id", LongType()),
    ("game_date", TS),
    ("home_team", StringType()),
    ("away_team", StringType()),
    ("home_odds", DoubleType()),
    ("draw_odds", DoubleType()),
    ("away_odds", DoubleType()),
    ("home_score", DoubleType()),
    ("away_score", DoubleType()),
    ("margin", DoubleType()),
    ("ingested_at", TS),
)

FIXTURES = _schema(
    ("fixture_id", LongType()),
    ("competition_id", LongType()),
    ("home_team", StringType()),
    ("away_team", StringType()),
    ("fixture_date", TS),
    ("listed_at", TS),
)

ODDS_PAGE_LINES = _schema(
    ("page_id", LongType()),
    ("competition_id", LongType()),
    ("scraped_at", TS),
    ("line_no", IntegerType()),
    ("line", StringType()),
)

SCHEMAS = {
    "competitions": COMPETITIONS,
    "team_aliases": TEAM_ALIASES,
    "match_results": MATCH_RESULTS,
    "odds_snapshots": ODDS_SNAPSHOTS,
    "fixtures": FIXTURES,
    "odds_page_lines": ODDS_PAGE_LINES,
}

# Columns a row of each table must carry; rows missing one are quarantined on ingest.
REQUIRED = {
    "competitions": ["competition_id", "country", "first_season", "name"],
    "team_aliases": ["alias_name", "competition_id", "team_name"],
    "match_results": ["match_id", "competition_id", "home_team", "away_team", "match_date", "updated_at"],
    "odds_snapshots": ["scrape_date", "competition_id", "game_date", "home_team", "away_team", "ingested_at"],
    "fixtures": ["fixture_id", "competition_id", "home_team", "away_team", "fixture_date", "listed_at"],
    "odds_page_lines": ["page_id", "competition_id", "scraped_at", "line_no", "line"],
}
