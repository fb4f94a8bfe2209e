SELECT match_id, side, team, points_after_game, for_after_game, against_after_game,
       for_after_game - against_after_game AS diff_after_game
FROM after_totals
