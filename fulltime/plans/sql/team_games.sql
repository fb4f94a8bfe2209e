SELECT match_id, side, competition_id, season, match_ts, match_date, team, opp_team, score, opp_score, odds,
       opp_odds, day_of_week, night_game, extra_time, win, loss, draw, points, result
FROM tr
