SELECT match_id,
       CASE WHEN home_score > away_score THEN 1 WHEN home_score < away_score THEN 0 END AS home_win,
       CASE WHEN NOT played THEN NULL WHEN home_score > away_score THEN 'home'
            WHEN home_score < away_score THEN 'away' ELSE 'draw' END AS winner,
       CASE WHEN played THEN home_score - away_score END AS margin
FROM regular
