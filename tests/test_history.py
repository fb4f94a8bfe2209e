"""Head-to-head totals and odds drift on rows built here: a draw, an unplayed match, two meetings
in one season (neither sees the other), a season with no meeting, snapshots tied on scrape time and
missing odds."""

from __future__ import annotations

import pandas as pd

from fulltime.plans.history import head_to_head
from tests.compare import spark_pandas

SCHEMA = "match_id long, side string, competition_id long, season int, match_ts string, team string, " \
         "opp_team string, win int, loss int, draw int"


def _rows():
    # made-up clubs "A" and "B"; win/loss/draw are null for the unplayed match 5
    meetings = [(1, 2018, 1, 0, 0), (2, 2018, 0, 1, 0), (3, 2019, 0, 0, 1), (4, 2021, 1, 0, 0), (5, 2022, None, None, None)]
    rows = []
    for mid, season, w, l, d in meetings:
        rows.append((mid, "home", 1, season, f"{season}-05-0{mid}", "A", "B", w, l, d))
        rows.append((mid, "away", 1, season, f"{season}-05-0{mid}", "B", "A", l, w, d))
    # the same clubs in another competition never count
    rows.append((9, "home", 2, 2021, "2021-06-01", "A", "B", 1, 0, 0))
    return rows


def test_earlier_seasons_only(spark):
    got = spark_pandas(head_to_head(spark.createDataFrame(_rows(), SCHEMA)))
    a = got[(got["team"] == "A") & (got["competition_id"] == 1)].set_index("match_id").sort_index()
    assert a["h2h_games"].tolist() == [0, 0, 2, 3, 4]
    assert a["h2h_wins"].tolist() == [0, 0, 1, 1, 2]
    assert a["h2h_losses"].tolist() == [0, 0, 1, 1, 1]
    assert a["h2h_draws"].tolist() == [0, 0, 0, 1, 1]
    assert a["h2h_win_rate"].isna().tolist() == [True, True, False, False, False]
    assert a.loc[5, "h2h_win_rate"] == 0.5
    b = got[(got["team"] == "B") & (got["competition_id"] == 1)].set_index("match_id").sort_index()
    assert b["h2h_wins"].tolist() == [0, 0, 1, 1, 1]
    other = got[got["competition_id"] == 2]
    assert other["h2h_games"].tolist() == [0]


def test_odds_drift_first_and_latest(spark):
    from fulltime.plans.odds import drift_from

    schema = ("competition_id long, home_team string, away_team string, scrape_date timestamp_ntz, "
              "ingested_at timestamp_ntz, game_date timestamp_ntz, home_odds double, draw_odds double, away_odds double")
    # made-up snapshots of two pairings
    rows = [
        (1, "A", "B", "2026-07-01 10:00:00", "2026-07-01 10:05:00", "2026-07-10 19:00:00", 2.0, 3.0, 1.8),
        (1, "A", "B", "2026-07-01 10:00:00", "2026-07-01 10:01:00", "2026-07-10 19:00:00", 2.2, 3.1, 1.7),
        (1, "A", "B", "2026-07-08 10:00:00", "2026-07-08 10:01:00", "2026-07-10 19:00:00", 1.6, None, 2.4),
        (1, "A", "B", "2026-07-08 10:00:00", "2026-07-08 10:09:00", "2026-07-10 19:00:00", 1.5, None, 2.5),
        (2, "C", "D", "2026-07-05 10:00:00", "2026-07-05 10:00:00", "2026-07-12 19:00:00", None, 3.3, 1.9),
    ]
    df = spark.createDataFrame(rows, "competition_id long, home_team string, away_team string, scrape_date string, "
                               "ingested_at string, game_date string, home_odds double, draw_odds double, "
                               "away_odds double")
    df = df.selectExpr(*[f"cast({c.split(' ')[0]} as {c.split(' ', 1)[1]}) as {c.split(' ')[0]}"
                         for c in schema.split(", ")])
    got = spark_pandas(drift_from(df)).set_index("competition_id").sort_index()
    ab = got.loc[1]
    # first: earliest scrape, earlier load; latest: latest scrape, later load
    assert (ab["first_home_odds"], ab["latest_home_odds"]) == (2.2, 1.5)
    assert abs(ab["home_odds_change"] - (1.5 - 2.2)) < 1e-12
    assert pd.isna(ab["latest_draw_odds"]) and pd.isna(ab["draw_odds_change"])
    assert abs(ab["away_odds_change"] - (2.5 - 1.7)) < 1e-12
    assert ab["n_snapshots"] == 4
    cd = got.loc[2]
    assert cd["n_snapshots"] == 1 and cd["away_odds_change"] == 0.0
    assert pd.isna(cd["home_odds_change"])
