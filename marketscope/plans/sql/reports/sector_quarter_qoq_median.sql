-- reads: growth_features
SELECT qcew_industry_code, quarter, CAST(median(estabs_qoq_pct_chg) AS DOUBLE) AS median_estabs_qoq
FROM growth_features GROUP BY qcew_industry_code, quarter
