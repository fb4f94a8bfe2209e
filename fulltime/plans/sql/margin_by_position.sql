SELECT CAST(home_position AS INTEGER) AS home_position, CAST(away_position AS INTEGER) AS away_position,
       count(*) AS n, avg(margin) AS mean_margin
FROM feat WHERE margin IS NOT NULL AND home_position IS NOT NULL AND away_position IS NOT NULL GROUP BY ALL
