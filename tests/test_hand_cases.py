"""Season and ladder features on small made-up leagues, with values worked out by hand."""

from __future__ import annotations

from datetime import datetime

import pytest

from fulltime.plans import features, ladder, season
from fulltime.sources.schemas import SCHEMAS


def league(spark, folder: str, matches: list[tuple]) -> str:
    """Store (kick-off, home, away, home score, away score) rows as a data folder's results."""
    rows = []
    for i, (kickoff, home, away, *scores) in enumerate(matches, 1):
        at = datetime.fromisoformat(kickoff)
        home_score, away_score = (None if s is None else float(s) for s in scores)
        values = {"match_id": i, "competition_id": 1, "home_team": home, "away_team": away, "home_score": home_score,
                  "away_score": away_score, "match_date": at.replace(hour=0, minute=0), "kickoff_local": at, "updated_at": at}
        rows.append(tuple(values.get(f) for f in SCHEMAS["match_results"].names))
    spark.createDataFrame(rows, SCHEMAS["match_results"]).write.mode("overwrite").parquet(f"{folder}/match_results.parquet")
    spark.createDataFrame([], SCHEMAS["team_aliases"]).write.mode("overwrite").parquet(f"{folder}/team_aliases.parquet")
    return folder


def of_team(df, team: str, *columns: str) -> list[tuple]:
    return [tuple(r[c] for c in columns) for r in df.where(df.team == team).orderBy("match_id").collect()]


@pytest.mark.parametrize(("scores", "wins", "losses"), [
    ([(9, 1), (9, 1), (1, 9), (9, 1), (5, 5)], [None, 1, 2, 0, 1], [None, 0, 0, 1, 0]),
    ([(9, 1), (5, 5), (9, 1)], [None, 1, 0], [None, 0, 0]),
    ([(9, 1), (None, None), (9, 1), (9, 1)], [None, 1, 1, 2], [None, 0, 0, 0]),
])
def test_streaks(spark, scratch, scores, wins, losses):
    root = league(spark, scratch, [(f"2020-03-0{i + 1} 15:00", "A", f"Club {i}", *s) for i, s in enumerate(scores)])
    assert of_team(season.streaks(spark, root), "A", "wins_in_a_row", "losses_in_a_row") == list(zip(wins, losses))


def test_rest_totals_and_days_restart_with_a_season_but_the_previous_result_does_not(spark, scratch):
    root = league(spark, scratch, [
        ("2020-08-01 12:00", "A", "B", 20.0, 10.0), ("2020-08-08 00:00", "C", "A", 6.0, 6.0),
        ("2020-08-08 20:00", "A", "D", None, None), ("2020-08-10 15:00", "A", "B", 0.0, 4.0), ("2021-03-01 15:00", "A", "B", 1.0, 0.0)])
    assert of_team(season.rest_days(spark, root), "A", "rest") == [(None,), (7,), (0,), (2,), (None,)]
    assert of_team(season.season_to_date(spark, root), "A", "total_points", "total_for", "total_diff") == [
        (0, 0.0, 0.0), (2, 20.0, 10.0), (3, 26.0, 10.0), (3, 26.0, 10.0), (0, 0.0, 0.0)]
    assert of_team(season.per_game_rates(spark, root), "A", "total_for_per_game") == [(None,), (20.0,), (13.0,), (13.0,), (None,)]
    days = of_team(season.days_since_outcome(spark, root), "A", "time_from_last_win", "time_from_last_draw")
    assert days[:2] == [(None, None), (6.5, None)] and days[2][1] == pytest.approx(20 / 24) and days[4] == (None, None)
    assert of_team(ladder.previous_match(spark, root), "A", "previous_result", "previous_points")[4] == (0.0, 0)


def test_the_table_opens_after_eight_matches_and_breaks_ties_by_the_latest_match(spark, scratch):
    matches = [(f"2020-03-{i + 1:02d} 15:00", f"Home {i}", f"Away {i}", 12.0, 2.0) for i in range(8)]
    matches += [("2020-03-20 15:00", "Home 7", "Late", 8.0, 8.0), ("2020-03-21 15:00", "Home 0", "Away 0", 8.0, 8.0)]
    got = {(r.match_id, r.side): r.position for r in ladder.ladder_position(spark, league(spark, scratch, matches)).collect()}
    assert all(got[i, side] is None for i in range(1, 9) for side in ("home", "away"))
    # All winners are level before match 9, so the latest of them leads; a team's first match has no place.
    assert (got[9, "home"], got[9, "away"]) == (1, None)
    # Before match 10 "Home 7" has 3 points; the first winner is the last of seven teams level on 2,
    # and "Late" with 1 point is ninth. The table holds the 16 teams with the latest matches.
    assert (got[10, "home"], got[10, "away"]) == (8, None)


def test_a_score_changes_only_later_features(spark, scratch):
    clubs = ["A", "B", "C", "D"]
    matches = [(f"2020-03-{i + 1:02d} 15:00", clubs[i % 4], clubs[(i + 1 + i // 4 % 3) % 4], float(i * 7 % 20), float(i * 5 % 20))
               for i in range(20)]
    known_after = {"home_score", "away_score", "home_win", "winner", "margin"}

    def table(rows: list[tuple]) -> dict[int, dict]:
        built = features.build_match_features(spark, league(spark, scratch, rows)).collect()
        return {r.match_id: {k: v for k, v in r.asDict().items() if k not in known_after} for r in built}

    before = table(matches)
    after = table([*matches[:11], (*matches[11][:3], 50.0, 0.0), *matches[12:]])
    changed = {i for i in before if before[i] != after[i]}
    assert changed and min(changed) > 12
