-- reads: growth_features
-- Interpolation between closest ranks at position (n - 1) * p, weighting the two neighbours.
SELECT qcew_industry_code, metric, n,
  CASE WHEN n = 0 THEN NULL WHEN CAST(floor((CAST(n - 1 AS DOUBLE) * 0.01)) AS BIGINT) = CAST(ceil((CAST(n - 1 AS DOUBLE) * 0.01)) AS BIGINT) OR v[CAST(floor((CAST(n - 1 AS DOUBLE) * 0.01)) AS BIGINT) + 1] = v[CAST(ceil((CAST(n - 1 AS DOUBLE) * 0.01)) AS BIGINT) + 1] THEN v[CAST(floor((CAST(n - 1 AS DOUBLE) * 0.01)) AS BIGINT) + 1] ELSE (CAST(CAST(ceil((CAST(n - 1 AS DOUBLE) * 0.01)) AS BIGINT) AS DOUBLE) - (CAST(n - 1 AS DOUBLE) * 0.01)) * v[CAST(floor((CAST(n - 1 AS DOUBLE) * 0.01)) AS BIGINT) + 1] + ((CAST(n - 1 AS DOUBLE) * 0.01) - CAST(CAST(floor((CAST(n - 1 AS DOUBLE) * 0.01)) AS BIGINT) AS DOUBLE)) * v[CAST(ceil((CAST(n - 1 AS DOUBLE) * 0.01)) AS BIGINT) + 1] END AS p01,
  CASE WHEN n = 0 THEN NULL WHEN CAST(floor((CAST(n - 1 AS DOUBLE) * 0.05)) AS BIGINT) = CAST(ceil((CAST(n - 1 AS DOUBLE) * 0.05)) AS BIGINT) OR v[CAST(floor((CAST(n - 1 AS DOUBLE) * 0.05)) AS BIGINT) + 1] = v[CAST(ceil((CAST(n - 1 AS DOUBLE) * 0.05)) AS BIGINT) + 1] THEN v[CAST(floor((CAST(n - 1 AS DOUBLE) * 0.05)) AS BIGINT) + 1] ELSE (CAST(CAST(ceil((CAST(n - 1 AS DOUBLE) * 0.05)) AS BIGINT) AS DOUBLE) - (CAST(n - 1 AS DOUBLE) * 0.05)) * v[CAST(floor((CAST(n - 1 AS DOUBLE) * 0.05)) AS BIGINT) + 1] + ((CAST(n - 1 AS DOUBLE) * 0.05) - CAST(CAST(floor((CAST(n - 1 AS DOUBLE) * 0.05)) AS BIGINT) AS DOUBLE)) * v[CAST(ceil((CAST(n - 1 AS DOUBLE) * 0.05)) AS BIGINT) + 1] END AS p05,
  CASE WHEN n = 0 THEN NULL WHEN CAST(floor((CAST(n - 1 AS DOUBLE) * 0.1)) AS BIGINT) = CAST(ceil((CAST(n - 1 AS DOUBLE) * 0.1)) AS BIGINT) OR v[CAST(floor((CAST(n - 1 AS DOUBLE) * 0.1)) AS BIGINT) + 1] = v[CAST(ceil((CAST(n - 1 AS DOUBLE) * 0.1)) AS BIGINT) + 1] THEN v[CAST(floor((CAST(n - 1 AS DOUBLE) * 0.1)) AS BIGINT) + 1] ELSE (CAST(CAST(ceil((CAST(n - 1 AS DOUBLE) * 0.1)) AS BIGINT) AS DOUBLE) - (CAST(n - 1 AS DOUBLE) * 0.1)) * v[CAST(floor((CAST(n - 1 AS DOUBLE) * 0.1)) AS BIGINT) + 1] + ((CAST(n - 1 AS DOUBLE) * 0.1) - CAST(CAST(floor((CAST(n - 1 AS DOUBLE) * 0.1)) AS BIGINT) AS DOUBLE)) * v[CAST(ceil((CAST(n - 1 AS DOUBLE) * 0.1)) AS BIGINT) + 1] END AS p10,
  CASE WHEN n = 0 THEN NULL WHEN CAST(floor((CAST(n - 1 AS DOUBLE) * 0.25)) AS BIGINT) = CAST(ceil((CAST(n - 1 AS DOUBLE) * 0.25)) AS BIGINT) OR v[CAST(floor((CAST(n - 1 AS DOUBLE) * 0.25)) AS BIGINT) + 1] = v[CAST(ceil((CAST(n - 1 AS DOUBLE) * 0.25)) AS BIGINT) + 1] THEN v[CAST(floor((CAST(n - 1 AS DOUBLE) * 0.25)) AS BIGINT) + 1] ELSE (CAST(CAST(ceil((CAST(n - 1 AS DOUBLE) * 0.25)) AS BIGINT) AS DOUBLE) - (CAST(n - 1 AS DOUBLE) * 0.25)) * v[CAST(floor((CAST(n - 1 AS DOUBLE) * 0.25)) AS BIGINT) + 1] + ((CAST(n - 1 AS DOUBLE) * 0.25) - CAST(CAST(floor((CAST(n - 1 AS DOUBLE) * 0.25)) AS BIGINT) AS DOUBLE)) * v[CAST(ceil((CAST(n - 1 AS DOUBLE) * 0.25)) AS BIGINT) + 1] END AS p25,
  CASE WHEN n = 0 THEN NULL WHEN CAST(floor((CAST(n - 1 AS DOUBLE) * 0.5)) AS BIGINT) = CAST(ceil((CAST(n - 1 AS DOUBLE) * 0.5)) AS BIGINT) OR v[CAST(floor((CAST(n - 1 AS DOUBLE) * 0.5)) AS BIGINT) + 1] = v[CAST(ceil((CAST(n - 1 AS DOUBLE) * 0.5)) AS BIGINT) + 1] THEN v[CAST(floor((CAST(n - 1 AS DOUBLE) * 0.5)) AS BIGINT) + 1] ELSE (CAST(CAST(ceil((CAST(n - 1 AS DOUBLE) * 0.5)) AS BIGINT) AS DOUBLE) - (CAST(n - 1 AS DOUBLE) * 0.5)) * v[CAST(floor((CAST(n - 1 AS DOUBLE) * 0.5)) AS BIGINT) + 1] + ((CAST(n - 1 AS DOUBLE) * 0.5) - CAST(CAST(floor((CAST(n - 1 AS DOUBLE) * 0.5)) AS BIGINT) AS DOUBLE)) * v[CAST(ceil((CAST(n - 1 AS DOUBLE) * 0.5)) AS BIGINT) + 1] END AS p50,
  CASE WHEN n = 0 THEN NULL WHEN CAST(floor((CAST(n - 1 AS DOUBLE) * 0.75)) AS BIGINT) = CAST(ceil((CAST(n - 1 AS DOUBLE) * 0.75)) AS BIGINT) OR v[CAST(floor((CAST(n - 1 AS DOUBLE) * 0.75)) AS BIGINT) + 1] = v[CAST(ceil((CAST(n - 1 AS DOUBLE) * 0.75)) AS BIGINT) + 1] THEN v[CAST(floor((CAST(n - 1 AS DOUBLE) * 0.75)) AS BIGINT) + 1] ELSE (CAST(CAST(ceil((CAST(n - 1 AS DOUBLE) * 0.75)) AS BIGINT) AS DOUBLE) - (CAST(n - 1 AS DOUBLE) * 0.75)) * v[CAST(floor((CAST(n - 1 AS DOUBLE) * 0.75)) AS BIGINT) + 1] + ((CAST(n - 1 AS DOUBLE) * 0.75) - CAST(CAST(floor((CAST(n - 1 AS DOUBLE) * 0.75)) AS BIGINT) AS DOUBLE)) * v[CAST(ceil((CAST(n - 1 AS DOUBLE) * 0.75)) AS BIGINT) + 1] END AS p75,
  CASE WHEN n = 0 THEN NULL WHEN CAST(floor((CAST(n - 1 AS DOUBLE) * 0.9)) AS BIGINT) = CAST(ceil((CAST(n - 1 AS DOUBLE) * 0.9)) AS BIGINT) OR v[CAST(floor((CAST(n - 1 AS DOUBLE) * 0.9)) AS BIGINT) + 1] = v[CAST(ceil((CAST(n - 1 AS DOUBLE) * 0.9)) AS BIGINT) + 1] THEN v[CAST(floor((CAST(n - 1 AS DOUBLE) * 0.9)) AS BIGINT) + 1] ELSE (CAST(CAST(ceil((CAST(n - 1 AS DOUBLE) * 0.9)) AS BIGINT) AS DOUBLE) - (CAST(n - 1 AS DOUBLE) * 0.9)) * v[CAST(floor((CAST(n - 1 AS DOUBLE) * 0.9)) AS BIGINT) + 1] + ((CAST(n - 1 AS DOUBLE) * 0.9) - CAST(CAST(floor((CAST(n - 1 AS DOUBLE) * 0.9)) AS BIGINT) AS DOUBLE)) * v[CAST(ceil((CAST(n - 1 AS DOUBLE) * 0.9)) AS BIGINT) + 1] END AS p90,
  CASE WHEN n = 0 THEN NULL WHEN CAST(floor((CAST(n - 1 AS DOUBLE) * 0.95)) AS BIGINT) = CAST(ceil((CAST(n - 1 AS DOUBLE) * 0.95)) AS BIGINT) OR v[CAST(floor((CAST(n - 1 AS DOUBLE) * 0.95)) AS BIGINT) + 1] = v[CAST(ceil((CAST(n - 1 AS DOUBLE) * 0.95)) AS BIGINT) + 1] THEN v[CAST(floor((CAST(n - 1 AS DOUBLE) * 0.95)) AS BIGINT) + 1] ELSE (CAST(CAST(ceil((CAST(n - 1 AS DOUBLE) * 0.95)) AS BIGINT) AS DOUBLE) - (CAST(n - 1 AS DOUBLE) * 0.95)) * v[CAST(floor((CAST(n - 1 AS DOUBLE) * 0.95)) AS BIGINT) + 1] + ((CAST(n - 1 AS DOUBLE) * 0.95) - CAST(CAST(floor((CAST(n - 1 AS DOUBLE) * 0.95)) AS BIGINT) AS DOUBLE)) * v[CAST(ceil((CAST(n - 1 AS DOUBLE) * 0.95)) AS BIGINT) + 1] END AS p95,
  CASE WHEN n = 0 THEN NULL WHEN CAST(floor((CAST(n - 1 AS DOUBLE) * 0.99)) AS BIGINT) = CAST(ceil((CAST(n - 1 AS DOUBLE) * 0.99)) AS BIGINT) OR v[CAST(floor((CAST(n - 1 AS DOUBLE) * 0.99)) AS BIGINT) + 1] = v[CAST(ceil((CAST(n - 1 AS DOUBLE) * 0.99)) AS BIGINT) + 1] THEN v[CAST(floor((CAST(n - 1 AS DOUBLE) * 0.99)) AS BIGINT) + 1] ELSE (CAST(CAST(ceil((CAST(n - 1 AS DOUBLE) * 0.99)) AS BIGINT) AS DOUBLE) - (CAST(n - 1 AS DOUBLE) * 0.99)) * v[CAST(floor((CAST(n - 1 AS DOUBLE) * 0.99)) AS BIGINT) + 1] + ((CAST(n - 1 AS DOUBLE) * 0.99) - CAST(CAST(floor((CAST(n - 1 AS DOUBLE) * 0.99)) AS BIGINT) AS DOUBLE)) * v[CAST(ceil((CAST(n - 1 AS DOUBLE) * 0.99)) AS BIGINT) + 1] END AS p99
FROM (
  SELECT qcew_industry_code, metric, count(value) AS n, list_sort(list(value) FILTER (WHERE value IS NOT NULL)) AS v
  FROM (
    SELECT qcew_industry_code, 'qtrly_estabs' AS metric, CAST(qtrly_estabs AS DOUBLE) AS value FROM growth_features
    UNION ALL SELECT qcew_industry_code, 'avg_monthly_employment' AS metric, CAST(avg_monthly_employment AS DOUBLE) AS value FROM growth_features
    UNION ALL SELECT qcew_industry_code, 'total_qtrly_wages' AS metric, CAST(total_qtrly_wages AS DOUBLE) AS value FROM growth_features
    UNION ALL SELECT qcew_industry_code, 'avg_wkly_wage' AS metric, CAST(avg_wkly_wage AS DOUBLE) AS value FROM growth_features
    UNION ALL SELECT qcew_industry_code, 'estabs_qoq_pct_chg' AS metric, CAST(estabs_qoq_pct_chg AS DOUBLE) AS value FROM growth_features
    UNION ALL SELECT qcew_industry_code, 'oty_qtrly_estabs_pct_chg' AS metric, CAST(oty_qtrly_estabs_pct_chg AS DOUBLE) AS value FROM growth_features
  ) t GROUP BY qcew_industry_code, metric
) s
