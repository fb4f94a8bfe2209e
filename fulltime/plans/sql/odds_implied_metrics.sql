SELECT g.competition_id, g.season, count(*) AS n, avg((y - p) ^ 2) AS mse, sqrt(avg((y - p) ^ 2)) AS rmse,
       CASE WHEN var_pop(y) > 0 THEN 1 - avg((y - p) ^ 2) / var_pop(y) END AS r2, max(pairs.auc) AS auc
FROM implied g
LEFT JOIN (
  SELECT a.competition_id, a.season,
         avg(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) AS auc
  FROM implied a JOIN implied b ON a.competition_id = b.competition_id AND a.season = b.season
  WHERE a.y = 1 AND b.y = 0 GROUP BY ALL) pairs
  ON pairs.competition_id = g.competition_id AND pairs.season = g.season
GROUP BY g.competition_id, g.season
