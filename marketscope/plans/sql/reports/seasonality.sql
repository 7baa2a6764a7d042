-- reads: growth_features
SELECT qcew_industry_code, quarter,
  median(estabs_qoq_pct_chg) AS median_estabs_qoq, median(employment_qoq_pct_chg) AS median_employment_qoq,
  median(wages_qoq_pct_chg) AS median_wages_qoq, avg(estabs_qoq_pct_chg) AS mean_estabs_qoq,
  CASE WHEN count(estabs_qoq_pct_chg) >= 2 THEN stddev_samp(estabs_qoq_pct_chg) END AS std_estabs_qoq,
  quantile_cont(estabs_qoq_pct_chg, 0.25) AS p25_estabs_qoq, quantile_cont(estabs_qoq_pct_chg, 0.75) AS p75_estabs_qoq,
  quantile_cont(estabs_qoq_pct_chg, 0.9) AS p90_estabs_qoq,
  100.0 * count(*) FILTER (WHERE estabs_qoq_pct_chg <> 0) / count(*) AS pct_nonzero
FROM growth_features GROUP BY qcew_industry_code, quarter
