SELECT t.match_id, t.side, t.team,
       CAST(date_diff('day', CAST(p.e_date AS DATE), CAST(t.match_date AS DATE)) AS INTEGER) AS rest
FROM tr t LEFT JOIN (
  SELECT * FROM earlier QUALIFY row_number() OVER (PARTITION BY match_id, side ORDER BY e_ts DESC, e_id DESC) = 1
) p ON p.match_id = t.match_id AND p.side = t.side
