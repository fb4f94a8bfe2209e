SELECT t.match_id, t.side, t.team, CAST(t.match_no AS INTEGER) AS match_no,
       CAST(CASE WHEN t.match_no > 8 THEN r.position END AS INTEGER) AS position_after_game
FROM tr t LEFT JOIN (
  SELECT competition_id, season, m, team,
         row_number() OVER (PARTITION BY competition_id, season, m ORDER BY pts DESC, diff DESC, last_no DESC, team ASC) AS position
  FROM (
    SELECT * FROM (
      SELECT q.competition_id, q.season, q.match_no AS m, p.team, p.match_no AS last_no,
             p.points_after_game AS pts, p.for_after_game - p.against_after_game AS diff
      FROM (SELECT DISTINCT competition_id, season, match_no FROM tr) q
      JOIN after_totals p ON p.competition_id = q.competition_id AND p.season = q.season AND p.played
       AND p.match_no <= q.match_no
      QUALIFY row_number() OVER (PARTITION BY q.competition_id, q.season, q.match_no, p.team ORDER BY p.match_no DESC) = 1)
    QUALIFY row_number() OVER (PARTITION BY competition_id, season, m ORDER BY last_no DESC, team DESC) <= 16)
) r ON r.competition_id = t.competition_id AND r.season = t.season AND r.m = t.match_no AND r.team = t.team
