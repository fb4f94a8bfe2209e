SELECT o.match_id, o.side, o.team, CAST(ceil(o.position / 4) AS INTEGER) AS ranking_quantile,
       CAST(ceil(o.opp_position / 4) AS INTEGER) AS opp_ranking_quantile,
       CAST(ceil(p.previous_opp_position / 4) AS INTEGER) AS previous_opp_ranking_quantile
FROM opp o JOIN prev p USING (match_id, side)
