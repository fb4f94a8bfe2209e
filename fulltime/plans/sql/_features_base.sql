feat AS (
  SELECT h.match_id, h.position AS home_position, a.position AS away_position,
         CASE WHEN n.played THEN n.home_score - n.away_score END AS margin,
         CASE WHEN n.home_score > n.away_score THEN 1 WHEN n.home_score < n.away_score THEN 0 END AS home_win,
         r.rest AS home_rest, ra.rest AS away_rest, n.match_ts, n.home_team, n.away_team, n.home_odds, n.away_odds,
         n.home_score, n.away_score
  FROM numbered n
  JOIN positions h ON h.match_id = n.match_id AND h.side = 'home'
  JOIN positions a ON a.match_id = n.match_id AND a.side = 'away'
  LEFT JOIN (SELECT t.match_id, t.side, date_diff('day', CAST(p.e_date AS DATE), CAST(t.match_date AS DATE)) AS rest
             FROM tr t LEFT JOIN (SELECT * FROM earlier QUALIFY row_number() OVER (PARTITION BY match_id, side ORDER BY e_ts DESC, e_id DESC) = 1) p
             ON p.match_id = t.match_id AND p.side = t.side) r ON r.match_id = n.match_id AND r.side = 'home'
  LEFT JOIN (SELECT t.match_id, t.side, date_diff('day', CAST(p.e_date AS DATE), CAST(t.match_date AS DATE)) AS rest
             FROM tr t LEFT JOIN (SELECT * FROM earlier QUALIFY row_number() OVER (PARTITION BY match_id, side ORDER BY e_ts DESC, e_id DESC) = 1) p
             ON p.match_id = t.match_id AND p.side = t.side) ra ON ra.match_id = n.match_id AND ra.side = 'away'
)
