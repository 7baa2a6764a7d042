-- reads: staged_panel
SELECT CAST(c.min_estabs AS INTEGER) AS min_estabs, count(p.qtrly_estabs) AS rows,
  CAST(count(p.qtrly_estabs) AS DOUBLE) / (SELECT count(*) FROM staged_panel WHERE qcew_industry_code IN (SELECT qcew_industry_code FROM dim_sectors)) AS row_share,
  median(p.yoy) AS median_yoy, quantile_cont(abs(p.yoy), 0.95) AS p95_abs_yoy,
  CASE WHEN count(p.qtrly_estabs) > 0 THEN CAST(count(*) FILTER (WHERE abs(p.yoy) > 100) AS DOUBLE) / count(p.qtrly_estabs) END AS extreme_share
FROM (SELECT * FROM (VALUES (1), (5), (10), (25)) t(min_estabs)) c
LEFT JOIN (SELECT qtrly_estabs, oty_qtrly_estabs_pct_chg AS yoy FROM staged_panel
           WHERE qcew_industry_code IN (SELECT qcew_industry_code FROM dim_sectors)) p
  ON p.qtrly_estabs >= c.min_estabs
GROUP BY c.min_estabs
