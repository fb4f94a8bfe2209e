SELECT r.match_id, r.side, r.competition_id, r.season, r.match_ts, r.team, r.opp_team,
       count(p.win) AS h2h_games, coalesce(sum(p.win), 0) AS h2h_wins,
       coalesce(sum(p.loss), 0) AS h2h_losses, coalesce(sum(p.draw), 0) AS h2h_draws,
       CASE WHEN count(p.win) > 0 THEN coalesce(sum(p.win), 0) / count(p.win) END AS h2h_win_rate
FROM tr r
LEFT JOIN tr p
  ON p.competition_id = r.competition_id AND p.team = r.team AND p.opp_team = r.opp_team AND p.season < r.season
GROUP BY r.match_id, r.side, r.competition_id, r.season, r.match_ts, r.team, r.opp_team
