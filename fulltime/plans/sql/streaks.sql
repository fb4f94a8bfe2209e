SELECT t.match_id, t.side, t.team,
  CASE WHEN o.n_before > 0 THEN CAST((SELECT count(*) FROM earlier e WHERE e.match_id = t.match_id AND e.side = t.side
       AND e.e_played
       AND NOT EXISTS (SELECT 1 FROM earlier y WHERE y.match_id = t.match_id AND y.side = t.side AND y.e_played
       AND y.e_win = 0 AND (y.e_ts > e.e_ts OR (y.e_ts = e.e_ts AND y.e_id >= e.e_id)))) AS INTEGER) END AS wins_in_a_row,
  CASE WHEN o.n_before > 0 THEN CAST((SELECT count(*) FROM earlier e WHERE e.match_id = t.match_id AND e.side = t.side
       AND e.e_played
       AND NOT EXISTS (SELECT 1 FROM earlier y WHERE y.match_id = t.match_id AND y.side = t.side AND y.e_played
       AND y.e_loss = 0 AND (y.e_ts > e.e_ts OR (y.e_ts = e.e_ts AND y.e_id >= e.e_id)))) AS INTEGER) END AS losses_in_a_row
FROM tr t JOIN totals o USING (match_id, side)
