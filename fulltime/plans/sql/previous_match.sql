SELECT match_id, side, team, CAST(previous_opp_position AS INTEGER) AS previous_opp_position, previous_result,
       CAST(previous_points AS INTEGER) AS previous_points,
       CAST(previous_points * ceil(previous_opp_position / 4) AS INTEGER) AS previous_result_ranking
FROM prev
