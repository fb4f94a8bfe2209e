, listed AS (
  SELECT competition_id, CAST(match_date AS DATE) AS day, home_team, away_team FROM match_results UNION ALL
  SELECT competition_id, CAST(game_date AS DATE), home_team, away_team FROM odds_snapshots UNION ALL
  SELECT competition_id, CAST(fixture_date AS DATE), home_team, away_team FROM fixtures
),
naming AS (
  SELECT competition_id, day, 'home' AS side, home_team AS name, away_team AS opponent FROM listed UNION ALL
  SELECT competition_id, day, 'away', away_team, home_team FROM listed
),
placed AS (
  SELECT DISTINCT n.competition_id, n.day, n.side, regexp_replace(n.name, '^\s+|\s+$', '', 'g') AS name,
         coalesce(o.team_name, regexp_replace(n.opponent, '^\s+|\s+$', '', 'g')) AS opponent
  FROM naming n
  LEFT JOIN alias o ON o.competition_id = n.competition_id AND o.alias_name = regexp_replace(n.opponent, '^\s+|\s+$', '', 'g')
)
SELECT a.competition_id, a.name, b.name AS other_name, count(DISTINCT (a.day, a.side, a.opponent)) AS n_matches,
       bool_and(coalesce(x.team_name, a.name) = coalesce(y.team_name, b.name)) AS is_known
FROM placed a
JOIN placed b ON b.competition_id = a.competition_id AND b.day = a.day AND b.side = a.side AND b.opponent = a.opponent AND a.name < b.name
LEFT JOIN alias x ON x.competition_id = a.competition_id AND x.alias_name = a.name
LEFT JOIN alias y ON y.competition_id = b.competition_id AND y.alias_name = b.name
GROUP BY a.competition_id, a.name, b.name
