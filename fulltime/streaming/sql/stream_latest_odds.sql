SELECT l.competition_id, l.home_team, l.away_team, l.scrape_date, l.game_date, l.home_odds, l.draw_odds,
       l.away_odds, m.mean_home_odds, m.mean_away_odds, m.n_snapshots
FROM latest_recent l
JOIN mean_recent m USING (competition_id, home_team, away_team)
