SELECT competition_id, season, team,
       CAST(row_number() OVER (PARTITION BY competition_id, season ORDER BY points DESC, diff DESC, last_no DESC, team ASC) AS INTEGER) AS position,
       played, wins, draws, losses, points, points_for, points_against, diff
FROM (
  SELECT competition_id, season, team, CAST(count(*) AS INTEGER) AS played, CAST(sum(win) AS INTEGER) AS wins,
         CAST(sum(draw) AS INTEGER) AS draws, CAST(sum(loss) AS INTEGER) AS losses, CAST(sum(points) AS BIGINT) AS points,
         sum(score) AS points_for, sum(opp_score) AS points_against, sum(score) - sum(opp_score) AS diff,
         max(match_no) AS last_no
  FROM tr WHERE played GROUP BY competition_id, season, team)
