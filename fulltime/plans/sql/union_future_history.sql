SELECT match_id, competition_id, season, match_ts, home_team, away_team, home_odds, away_odds, home_score,
       away_score, night_game, day_of_week, extra_time, false AS is_future
FROM regular WHERE match_ts < TIMESTAMP '{as_of}'
UNION ALL
SELECT c.fixture_id, c.competition_id, CAST(year(c.fixture_date) AS INTEGER), c.fixture_date, c.home_team, c.away_team,
       l.home_odds, l.away_odds, NULL, NULL, CASE WHEN hour(c.fixture_date) >= 17 THEN 1 ELSE 0 END,
       strftime(c.fixture_date, '%a'), 0, true
FROM coming c LEFT JOIN latest_recent l USING (competition_id, home_team, away_team)
