SELECT competition_id, home_team, away_team, game_date AS match_ts, home_odds, draw_odds, away_odds,
       CAST(NULL AS DOUBLE) AS home_score, CAST(NULL AS DOUBLE) AS away_score
FROM odds_named WHERE game_date >= TIMESTAMP '{as_of}'
QUALIFY row_number() OVER (PARTITION BY competition_id, home_team, away_team
                           ORDER BY scrape_date, ingested_at, home_odds NULLS LAST) = 1
