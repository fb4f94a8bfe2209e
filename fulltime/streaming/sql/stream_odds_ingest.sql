SELECT DISTINCT scrape_date, competition_id, game_date, home_team, away_team, home_odds, draw_odds, away_odds,
       home_score, away_score, margin, ingested_at
FROM odds_named
WHERE game_date IS NOT NULL AND NOT coalesce(home_team = away_team, false)
