SELECT n.competition_id, n.raw_name,
       coalesce(a.team_name, regexp_replace(n.raw_name, '^\s+|\s+$', '', 'g')) AS team_name,
       a.team_name IS NOT NULL AS is_alias
FROM (
  SELECT DISTINCT competition_id, raw_name FROM (
    SELECT competition_id, home_team AS raw_name FROM match_results UNION ALL
    SELECT competition_id, away_team FROM match_results UNION ALL
    SELECT competition_id, home_team FROM odds_snapshots UNION ALL
    SELECT competition_id, away_team FROM odds_snapshots UNION ALL
    SELECT competition_id, home_team FROM fixtures UNION ALL
    SELECT competition_id, away_team FROM fixtures)
  WHERE competition_id IS NOT NULL AND raw_name IS NOT NULL) n
LEFT JOIN alias a ON a.competition_id = n.competition_id
 AND a.alias_name = regexp_replace(n.raw_name, '^\s+|\s+$', '', 'g')
