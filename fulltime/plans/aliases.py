"""Names that look like one club, found from the matches they are listed for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulltime.functions.names import canonicalise, trimmed
from fulltime.sources import tables

# Tables that name both teams of a match, with the column of its day.
MATCH_DAYS = {"match_results": "match_date", "odds_snapshots": "game_date", "fixtures": "fixture_date"}


def listings(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct (competition, day, home name, away name) that a table lists, names trimmed."""
    found = None
    for table, day in MATCH_DAYS.items():
        rows = tables.read_table(spark, root, table).select(
            "competition_id", F.to_date(day).alias("day"), trimmed("home_team").alias("home"), trimmed("away_team").alias("away"))
        found = rows if found is None else found.unionByName(rows)
    return found.dropna().distinct()


def find_team_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of names that were listed on the same side against the same club on the same day, how
    many such matches there are, and whether the alias table knows that they are one club.

    Repeated listings are dropped in each task before anything is grouped. A group is one club's
    opponents of a day on one side, whose number does not grow with the data.
    """
    named = listings(spark, root).withColumns({"home_club": F.col("home"), "away_club": F.col("away")})
    named = canonicalise(named, tables.team_aliases(spark, root), ["home_club", "away_club"])

    def side(own: str, other: str) -> F.Column:
        name = F.struct(F.col(own).alias("name"), F.col(f"{own}_club").alias("club"))
        return F.struct(F.lit(own).alias("side"), F.col(f"{other}_club").alias("opponent"), name.alias("own"))

    sides = named.select("competition_id", "day", F.inline(F.array(side("home", "away"), side("away", "home"))))
    names = sides.groupBy("competition_id", "day", "side", "opponent").agg(F.array_sort(F.collect_set("own")).alias("names"))
    following = F.transform("names", lambda a, i: F.transform(
        F.slice("names", i + 2, F.size("names")), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    pairs = names.where(F.size("names") > 1).select("competition_id", F.explode(F.flatten(following)).alias("pair"))
    return pairs.groupBy("competition_id", F.col("pair.a.name").alias("name"), F.col("pair.b.name").alias("other_name")).agg(
        F.count("*").alias("n_matches"), F.first(F.col("pair.a.club") == F.col("pair.b.club")).alias("is_known"))
