SELECT s.series, CAST(b.bin AS INTEGER) AS bin, CAST(b.bin * 6 AS INTEGER) AS bin_start,
       count(v.value) AS count, count(v.value) / (max(t.total) * 6.0) AS density
FROM (SELECT 'home_score' AS series UNION ALL SELECT 'away_score') s
CROSS JOIN range(11) b(bin)
JOIN (SELECT series, count(*) AS total FROM (
        SELECT 'home_score' AS series, home_score AS value FROM regular WHERE played UNION ALL
        SELECT 'away_score', away_score FROM regular WHERE played) WHERE value BETWEEN 0 AND 66 GROUP BY series) t
  ON t.series = s.series
LEFT JOIN (SELECT 'home_score' AS series, home_score AS value FROM regular WHERE played UNION ALL
           SELECT 'away_score', away_score FROM regular WHERE played) v
  ON v.series = s.series AND v.value BETWEEN 0 AND 66 AND least(floor(v.value / 6), 10) = b.bin
GROUP BY s.series, b.bin
