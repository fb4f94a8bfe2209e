SELECT match_id, competition_id, season, match_date, match_ts, home_team, away_team, home_odds, away_odds,
       home_score, away_score, is_play_off, extra_time, night_game, day_of_week, played
FROM clean
