SELECT competition_id, home_team, away_team, count(*) AS n, avg(home_score - away_score) AS mean_margin
FROM regular WHERE played GROUP BY ALL
