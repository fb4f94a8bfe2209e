SELECT t.match_id, t.side, t.team,
  (SELECT epoch_us(t.match_ts) - epoch_us(max(e.e_ts)) FROM earlier e WHERE e.match_id = t.match_id AND e.side = t.side AND e.e_win = 1) / 86400000000.0 AS time_from_last_win,
  (SELECT epoch_us(t.match_ts) - epoch_us(max(e.e_ts)) FROM earlier e WHERE e.match_id = t.match_id AND e.side = t.side AND e.e_loss = 1) / 86400000000.0 AS time_from_last_loss,
  (SELECT epoch_us(t.match_ts) - epoch_us(max(e.e_ts)) FROM earlier e WHERE e.match_id = t.match_id AND e.side = t.side AND e.e_draw = 1) / 86400000000.0 AS time_from_last_draw,
  (SELECT epoch_us(t.match_ts) - epoch_us(max(e.e_ts)) FROM earlier e WHERE e.match_id = t.match_id AND e.side = t.side AND e.e_extra = 1) / 86400000000.0 AS time_from_last_extra_time_game
FROM tr t
