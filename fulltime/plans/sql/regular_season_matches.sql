SELECT match_id, competition_id, season, match_ts, home_team, away_team, home_score, away_score, played
FROM regular
