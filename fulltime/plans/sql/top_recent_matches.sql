SELECT CAST(row_number() OVER (ORDER BY match_ts DESC, match_id DESC) AS INTEGER) AS rank, match_id, match_ts,
       home_team, away_team, home_odds, away_odds, home_score, away_score
FROM numbered ORDER BY match_ts DESC, match_id DESC LIMIT 20
