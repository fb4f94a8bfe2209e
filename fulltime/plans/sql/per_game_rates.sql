SELECT match_id, side, team,
       CASE WHEN n_before > 0 THEN total_for / n_before END AS total_for_per_game,
       CASE WHEN n_before > 0 THEN total_against / n_before END AS total_against_per_game,
       CASE WHEN n_before > 0 THEN (total_for - total_against) / n_before END AS total_diff_per_game
FROM totals
