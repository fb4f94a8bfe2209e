SELECT competition_id, team, side, count(*) AS games, CAST(sum(win) AS BIGINT) AS wins, sum(win) / count(*) AS win_rate
FROM tr WHERE played GROUP BY ALL
