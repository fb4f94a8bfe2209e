SELECT match_id, side, team, total_points, total_for, total_against, total_for - total_against AS total_diff
FROM totals
