SELECT match_id, competition_id, season, CAST(match_no AS INTEGER) AS game_id_season,
       CASE WHEN match_no <= 8 THEN 1 ELSE 0 END AS first_round,
       CASE WHEN match_no BETWEEN 9 AND 16 THEN 1 ELSE 0 END AS second_round
FROM numbered
