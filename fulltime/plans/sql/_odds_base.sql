odds_named AS (
  SELECT DISTINCT o.scrape_date, o.competition_id, o.game_date,
         coalesce(ah.team_name, regexp_replace(o.home_team, '^\s+|\s+$', '', 'g')) AS home_team,
         coalesce(aa.team_name, regexp_replace(o.away_team, '^\s+|\s+$', '', 'g')) AS away_team,
         o.home_odds, o.draw_odds, o.away_odds, o.home_score, o.away_score, o.margin, o.ingested_at,
         o.home_team AS raw_home, o.away_team AS raw_away
  FROM odds_snapshots o
  LEFT JOIN alias ah ON ah.competition_id = o.competition_id AND ah.alias_name = regexp_replace(o.home_team, '^\s+|\s+$', '', 'g')
  LEFT JOIN alias aa ON aa.competition_id = o.competition_id AND aa.alias_name = regexp_replace(o.away_team, '^\s+|\s+$', '', 'g')
),
recent AS (
  SELECT * FROM odds_named
  WHERE scrape_date >= TIMESTAMP '{as_of}' - INTERVAL 14 DAY AND scrape_date <= TIMESTAMP '{as_of}'
),
latest_recent AS (
  SELECT competition_id, home_team, away_team, scrape_date, game_date, home_odds, draw_odds, away_odds
  FROM recent
  QUALIFY row_number() OVER (PARTITION BY competition_id, home_team, away_team
                             ORDER BY scrape_date DESC, ingested_at DESC, game_date DESC, home_odds ASC NULLS LAST) = 1
),
mean_recent AS (
  SELECT competition_id, home_team, away_team, avg(home_odds) AS mean_home_odds, avg(away_odds) AS mean_away_odds,
         count(*) AS n_snapshots
  FROM recent GROUP BY ALL
),
fixtures_named AS (
  SELECT f.fixture_id, f.competition_id, f.fixture_date, f.listed_at,
         coalesce(ah.team_name, regexp_replace(f.home_team, '^\s+|\s+$', '', 'g')) AS home_team,
         coalesce(aa.team_name, regexp_replace(f.away_team, '^\s+|\s+$', '', 'g')) AS away_team
  FROM fixtures f
  LEFT JOIN alias ah ON ah.competition_id = f.competition_id AND ah.alias_name = regexp_replace(f.home_team, '^\s+|\s+$', '', 'g')
  LEFT JOIN alias aa ON aa.competition_id = f.competition_id AND aa.alias_name = regexp_replace(f.away_team, '^\s+|\s+$', '', 'g')
),
coming AS (
  SELECT * FROM (
    SELECT * FROM fixtures_named
    QUALIFY row_number() OVER (PARTITION BY competition_id, home_team, away_team ORDER BY listed_at DESC, fixture_id DESC) = 1)
  WHERE fixture_date >= TIMESTAMP '{as_of}'
)
