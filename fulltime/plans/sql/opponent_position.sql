SELECT match_id, side, team, CAST(position AS INTEGER) AS position, CAST(opp_position AS INTEGER) AS opp_position FROM opp
