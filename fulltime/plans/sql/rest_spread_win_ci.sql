SELECT CAST(home_rest - away_rest AS INTEGER) AS rest_spread, count(*) AS n, avg(home_win) AS mean_home_win,
       stddev_samp(home_win) AS sd,
       avg(home_win) - 1.96 * stddev_samp(home_win) / sqrt(count(*)) AS ci_low,
       avg(home_win) + 1.96 * stddev_samp(home_win) / sqrt(count(*)) AS ci_high
FROM feat WHERE home_win IS NOT NULL AND home_rest - away_rest BETWEEN -10 AND 10 GROUP BY 1
