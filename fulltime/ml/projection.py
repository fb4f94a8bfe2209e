"""The rest of a season played out from the predicted chances of its coming matches."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulltime.ml.training import score_coming_matches
from fulltime.params import RULES, run_time
from fulltime.plans.matches import ingest_match_results, regular_season, team_rows

# Times the rest of a season is played out: the standard error of a chance is at most 0.0025.
PLAYED_OUT = 40_000
SEED = 1234
PAIRING = ["competition_id", "home_team", "away_team"]


def place_chances(teams: pd.DataFrame, coming: pd.DataFrame) -> pd.DataFrame:
    """Add ``p_first`` and ``p_top4`` to the teams of one competition.

    ``teams`` holds points and points difference so far, ``coming`` the matches left with their
    chances. Equal final points are ordered by the difference so far, then by name.
    """
    teams = teams.sort_values(["diff", "team"], ascending=[False, True])
    row = {team: i for i, team in enumerate(teams.team)}
    points = np.tile(teams.points_now.to_numpy(dtype=np.int32), (PLAYED_OUT, 1))
    random = np.random.default_rng(SEED)
    for match in coming.sort_values(["home_team", "away_team"]).itertuples():
        drawn = random.random(PLAYED_OUT)
        home_win, no_loss = drawn < match.p_home, drawn < match.p_home + match.p_draw
        draw = no_loss & ~home_win
        points[:, row[match.home_team]] += RULES.win_points * home_win + RULES.draw_points * draw
        points[:, row[match.away_team]] += RULES.win_points * ~no_loss + RULES.draw_points * draw
    places = np.argsort(-points, axis=1, kind="stable")

    def share(upto: int) -> np.ndarray:
        return np.bincount(places[:, :upto].ravel(), minlength=len(teams)) / PLAYED_OUT

    return teams.drop(columns="diff").assign(p_first=share(1), p_top4=share(4))


def season_so_far(regular: DataFrame) -> DataFrame:
    """Points and points difference of each team row of played matches."""
    return team_rows(regular.where("played")).select(
        "competition_id", "team", F.col("points").alias("points_now"), (F.col("score") - F.col("opp_score")).alias("diff"),
        F.lit(0).alias("matches_left"), F.lit(0.0).alias("points_to_come"))


def season_to_come(coming: DataFrame) -> DataFrame:
    """Expected points of each side of the coming matches."""
    def side(team: str, chance: str):
        points = RULES.win_points * F.col(chance) + RULES.draw_points * F.col("p_draw")
        return F.struct(F.col(team).alias("team"), points.alias("points_to_come"))

    sides = coming.select("competition_id", F.inline(F.array(side("home_team", "p_home"), side("away_team", "p_away"))))
    return sides.select("competition_id", "team", F.lit(0).alias("points_now"), F.lit(0.0).alias("diff"),
                        F.lit(1).alias("matches_left"), "points_to_come")


def project_final_ladder(spark: SparkSession, root: str, as_of=None, store: str | None = None,
                         model_id: str | None = None, table: str | None = None) -> DataFrame:
    """Expected final points of every team of the running season, and its chances of ending
    first or among the first four.

    Coming pairings whose regular-season match is already past are finals and do not count. A
    group played out is one competition: its teams and the matches left to them.
    """
    now = run_time(spark, as_of)
    past = regular_season(ingest_match_results(spark, root)).where((F.col("season") == F.year(now)) & (F.col("match_ts") < now))
    scored = score_coming_matches(spark, root, as_of=as_of, store=store, model_id=model_id, table=table)
    coming = (scored.where(F.year("match_ts") == F.year(now)).select(*PAIRING, "p_home", "p_draw", "p_away")
              .join(past.select(*PAIRING), PAIRING, "left_anti"))
    teams = season_so_far(past).unionByName(season_to_come(coming)).groupBy("competition_id", "team").agg(
        F.sum("points_now").alias("points_now"), F.sum("matches_left").cast("int").alias("matches_left"),
        (F.sum("points_now") + F.sum("points_to_come")).alias("expected_points"), F.sum("diff").alias("diff"))
    return teams.groupBy("competition_id").cogroup(coming.groupBy("competition_id")).applyInPandas(
        place_chances, "competition_id bigint, team string, points_now bigint, matches_left int, expected_points double, "
                       "p_first double, p_top4 double")
