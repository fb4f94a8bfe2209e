SELECT match_id, side, team, CAST(match_no AS INTEGER) AS match_no, CAST(position AS INTEGER) AS position FROM positions
