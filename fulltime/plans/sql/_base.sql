-- Shared CTEs of the reference SQL (DuckDB dialect): clean matches and team rows written
-- with self-joins instead of running windows, so they check the window plans independently.
alias AS (
  SELECT DISTINCT competition_id, alias_name, team_name FROM team_aliases
),
raw AS (
  SELECT r.*, regexp_replace(r.home_team, '^\s+|\s+$', '', 'g') AS home_trim,
         regexp_replace(r.away_team, '^\s+|\s+$', '', 'g') AS away_trim
  FROM match_results r
  WHERE r.match_id IS NOT NULL AND r.competition_id IS NOT NULL AND r.home_team IS NOT NULL
    AND r.away_team IS NOT NULL AND r.match_date IS NOT NULL AND r.updated_at IS NOT NULL
),
named AS (
  SELECT raw.* EXCLUDE (home_team, away_team, home_trim, away_trim),
         coalesce(ah.team_name, raw.home_trim) AS home_team,
         coalesce(aa.team_name, raw.away_trim) AS away_team
  FROM raw
  LEFT JOIN alias ah ON ah.competition_id = raw.competition_id AND ah.alias_name = raw.home_trim
  LEFT JOIN alias aa ON aa.competition_id = raw.competition_id AND aa.alias_name = raw.away_trim
),
latest AS (
  SELECT n.* FROM named n
  WHERE NOT EXISTS (
    SELECT 1 FROM named m
    WHERE m.competition_id = n.competition_id AND m.home_team = n.home_team AND m.away_team = n.away_team
      AND m.match_date = n.match_date
      AND (m.updated_at > n.updated_at OR (m.updated_at = n.updated_at AND m.match_id > n.match_id)))
),
clean AS (
  SELECT DISTINCT match_id, competition_id, CAST(year(match_date) AS INTEGER) AS season, match_date,
         coalesce(kickoff_local, match_date) AS match_ts, home_team, away_team, home_odds, away_odds,
         home_score, away_score, coalesce(play_off = 'Y', false) AS is_play_off,
         CASE WHEN over_time = 'Y' THEN 1 ELSE 0 END AS extra_time,
         CASE WHEN hour(kickoff_local) >= 17 THEN 1 ELSE 0 END AS night_game,
         strftime(match_date, '%a') AS day_of_week,
         (home_score IS NOT NULL AND away_score IS NOT NULL) AS played
  FROM latest
),
regular AS (SELECT * FROM clean WHERE NOT is_play_off),
numbered AS (
  SELECT a.*, (SELECT count(*) FROM regular b WHERE b.competition_id = a.competition_id AND b.season = a.season
                 AND (b.match_ts < a.match_ts OR (b.match_ts = a.match_ts AND b.match_id <= a.match_id))) AS match_no
  FROM regular a
),
sides AS (
  SELECT match_id, 'home' AS side, competition_id, season, match_ts, match_date, home_team AS team,
         away_team AS opp_team, home_score AS score, away_score AS opp_score, home_odds AS odds,
         away_odds AS opp_odds, day_of_week, night_game, extra_time, match_no, played
  FROM numbered
  UNION ALL
  SELECT match_id, 'away', competition_id, season, match_ts, match_date, away_team, home_team, away_score,
         home_score, away_odds, home_odds, day_of_week, night_game, extra_time, match_no, played
  FROM numbered
),
tr AS (
  SELECT *,
    CASE WHEN played THEN CAST(score > opp_score AS INTEGER) END AS win,
    CASE WHEN played THEN CAST(score < opp_score AS INTEGER) END AS loss,
    CASE WHEN played THEN CAST(score = opp_score AS INTEGER) END AS draw,
    CASE WHEN NOT played THEN 0 WHEN score > opp_score THEN 2 WHEN score < opp_score THEN 0 ELSE 1 END AS points,
    CASE WHEN played AND score > opp_score THEN 1.0 WHEN played AND score < opp_score THEN 0.0 END AS result
  FROM sides
),
-- every (row, earlier row of the same team season) pair; small per season
earlier AS (
  SELECT a.match_id, a.side, b.match_id AS e_id, b.match_ts AS e_ts, b.match_no AS e_no, b.played AS e_played,
         b.win AS e_win, b.loss AS e_loss, b.draw AS e_draw, b.points AS e_points, b.score AS e_score,
         b.opp_score AS e_opp, b.extra_time AS e_extra, b.match_date AS e_date
  FROM tr a JOIN tr b ON a.competition_id = b.competition_id AND a.team = b.team AND a.season = b.season
   AND (b.match_ts < a.match_ts OR (b.match_ts = a.match_ts AND b.match_id < a.match_id))
),
totals AS (
  SELECT t.match_id, t.side, t.team,
    CAST(coalesce(sum(CASE WHEN e.e_played THEN e.e_points END), 0) AS BIGINT) AS total_points,
    coalesce(sum(CASE WHEN e.e_played THEN e.e_score END), 0.0) AS total_for,
    coalesce(sum(CASE WHEN e.e_played THEN e.e_opp END), 0.0) AS total_against,
    count(CASE WHEN e.e_played THEN 1 END) AS n_before
  FROM tr t LEFT JOIN earlier e ON e.match_id = t.match_id AND e.side = t.side
  GROUP BY t.match_id, t.side, t.team
),
after_totals AS (
  SELECT t.*, CAST(o.total_points + CASE WHEN tr.played THEN tr.points ELSE 0 END AS BIGINT) AS points_after_game,
         o.total_for + CASE WHEN tr.played THEN tr.score ELSE 0 END AS for_after_game,
         o.total_against + CASE WHEN tr.played THEN tr.opp_score ELSE 0 END AS against_after_game
  FROM tr t JOIN totals o USING (match_id, side) JOIN tr ON tr.match_id = t.match_id AND tr.side = t.side
),
-- league table before match m: each team's latest played row with match_no < m
table_rows AS (
  SELECT q.competition_id, q.season, q.match_no AS m, p.team, p.match_no AS last_no,
         p.points_after_game AS pts, p.for_after_game - p.against_after_game AS diff
  FROM (SELECT DISTINCT competition_id, season, match_no FROM tr) q
  JOIN after_totals p ON p.competition_id = q.competition_id AND p.season = q.season AND p.played
   AND p.match_no < q.match_no
  QUALIFY row_number() OVER (PARTITION BY q.competition_id, q.season, q.match_no, p.team ORDER BY p.match_no DESC) = 1
),
ranked AS (
  SELECT competition_id, season, m, team,
         row_number() OVER (PARTITION BY competition_id, season, m ORDER BY pts DESC, diff DESC, last_no DESC, team ASC) AS position
  FROM (SELECT * FROM table_rows
        QUALIFY row_number() OVER (PARTITION BY competition_id, season, m ORDER BY last_no DESC, team DESC) <= 16)
),
positions AS (
  SELECT t.match_id, t.side, t.team, t.match_no,
         CASE WHEN t.match_no > 8 THEN r.position END AS position
  FROM tr t LEFT JOIN ranked r ON r.competition_id = t.competition_id AND r.season = t.season
   AND r.m = t.match_no AND r.team = t.team
),
opp AS (
  SELECT p.*, o.position AS opp_position
  FROM positions p JOIN positions o ON o.match_id = p.match_id AND o.side <> p.side
),
prev AS (
  SELECT t.match_id, t.side, t.team, o.opp_position AS previous_opp_position, pt.result AS previous_result,
         pt.points AS previous_points
  FROM tr t
  LEFT JOIN LATERAL (
    SELECT b.match_id, b.side FROM tr b
    WHERE b.competition_id = t.competition_id AND b.team = t.team
      AND (b.match_ts < t.match_ts OR (b.match_ts = t.match_ts AND b.match_id < t.match_id))
    ORDER BY b.match_ts DESC, b.match_id DESC LIMIT 1) pr ON true
  LEFT JOIN tr pt ON pt.match_id = pr.match_id AND pt.side = pr.side
  LEFT JOIN opp o ON o.match_id = pr.match_id AND o.side = pr.side
)
,
implied AS (
  SELECT competition_id, season, (1 / home_odds) / (1 / home_odds + 1 / away_odds) AS p,
         CAST(home_score > away_score AS INTEGER) AS y
  FROM regular WHERE played AND home_score <> away_score AND home_odds > 1 AND away_odds > 1
)
