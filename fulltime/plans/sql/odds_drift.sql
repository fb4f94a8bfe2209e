SELECT f.competition_id, f.home_team, f.away_team,
       f.scrape_date AS first_scrape_date, l.scrape_date AS latest_scrape_date,
       f.home_odds AS first_home_odds, l.home_odds AS latest_home_odds, l.home_odds - f.home_odds AS home_odds_change,
       f.draw_odds AS first_draw_odds, l.draw_odds AS latest_draw_odds, l.draw_odds - f.draw_odds AS draw_odds_change,
       f.away_odds AS first_away_odds, l.away_odds AS latest_away_odds, l.away_odds - f.away_odds AS away_odds_change,
       m.n_snapshots
FROM (
  SELECT * FROM recent
  QUALIFY row_number() OVER (PARTITION BY competition_id, home_team, away_team
                             ORDER BY scrape_date, ingested_at, game_date, home_odds NULLS LAST,
                                      draw_odds NULLS LAST, away_odds NULLS LAST) = 1
) f
JOIN (
  SELECT * FROM recent
  QUALIFY row_number() OVER (PARTITION BY competition_id, home_team, away_team
                             ORDER BY scrape_date DESC, ingested_at DESC, game_date DESC, home_odds NULLS LAST,
                                      draw_odds NULLS LAST, away_odds NULLS LAST) = 1
) l USING (competition_id, home_team, away_team)
JOIN mean_recent m USING (competition_id, home_team, away_team)
