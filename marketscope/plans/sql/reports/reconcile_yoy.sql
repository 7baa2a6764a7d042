-- reads: exploratory
SELECT count(d) AS n, avg(d) AS mean, CASE WHEN count(d) >= 2 THEN stddev_samp(d) END AS std, min(d) AS min,
  quantile_cont(d, 0.01) AS p01, quantile_cont(d, 0.05) AS p05, quantile_cont(d, 0.5) AS p50, quantile_cont(d, 0.95) AS p95,
  quantile_cont(d, 0.99) AS p99, max(d) AS max
FROM (SELECT oty_qtrly_estabs_pct_chg - estabs_yoy AS d FROM exploratory
      WHERE oty_qtrly_estabs_pct_chg IS NOT NULL AND estabs_yoy IS NOT NULL) t
