-- Exploratory measures and forward targets, one row per staged row with a mapped sector.
SELECT *,
  CASE WHEN qtrly_estabs > 0 AND estabs_next1 IS NOT NULL THEN 100.0 * CAST(estabs_next1 - qtrly_estabs AS DOUBLE) / CAST(qtrly_estabs AS DOUBLE) END AS next1_pct,
  CASE WHEN qtrly_estabs > 0 AND estabs_next4 IS NOT NULL THEN 100.0 * CAST(estabs_next4 - qtrly_estabs AS DOUBLE) / CAST(qtrly_estabs AS DOUBLE) END AS next4_pct
FROM (
  SELECT *, estabs_qoq - lag(estabs_qoq) OVER w AS estabs_qoq_diff, employment_qoq - lag(employment_qoq) OVER w AS employment_qoq_diff, wages_qoq - lag(wages_qoq) OVER w AS wages_qoq_diff, lead(qtrly_estabs, 1) OVER w AS estabs_next1, lead(qtrly_estabs, 4) OVER w AS estabs_next4
  FROM (
    SELECT *, estabs_l1 AS estabs_lag1, estabs_l4 AS estabs_lag4, CASE WHEN estabs_l1 > 0 THEN 100.0 * (CAST(qtrly_estabs AS DOUBLE) - estabs_l1) / estabs_l1 END AS estabs_qoq, CASE WHEN estabs_l4 > 0 THEN 100.0 * (CAST(qtrly_estabs AS DOUBLE) - estabs_l4) / estabs_l4 END AS estabs_yoy, CASE WHEN (CASE WHEN CAST(qtrly_estabs AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l3 IS NOT NULL THEN 1 ELSE 0 END) >= 2 THEN (CASE WHEN ((CASE WHEN CAST(qtrly_estabs AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(CAST(qtrly_estabs AS DOUBLE) AS DOUBLE), 0.0) + coalesce(CAST(estabs_l1 AS DOUBLE), 0.0) + coalesce(CAST(estabs_l2 AS DOUBLE), 0.0) + coalesce(CAST(estabs_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN CAST(qtrly_estabs AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END) END AS estabs_mean4, CASE WHEN (CASE WHEN CAST(qtrly_estabs AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l3 IS NOT NULL THEN 1 ELSE 0 END) >= 3 THEN (CASE WHEN ((CASE WHEN CAST(qtrly_estabs AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l3 IS NOT NULL THEN 1 ELSE 0 END)) >= 2 THEN sqrt(((CASE WHEN CAST(qtrly_estabs AS DOUBLE) IS NOT NULL THEN (CAST(CAST(qtrly_estabs AS DOUBLE) AS DOUBLE) - (CASE WHEN ((CASE WHEN CAST(qtrly_estabs AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(CAST(qtrly_estabs AS DOUBLE) AS DOUBLE), 0.0) + coalesce(CAST(estabs_l1 AS DOUBLE), 0.0) + coalesce(CAST(estabs_l2 AS DOUBLE), 0.0) + coalesce(CAST(estabs_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN CAST(qtrly_estabs AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END)) * (CAST(CAST(qtrly_estabs AS DOUBLE) AS DOUBLE) - (CASE WHEN ((CASE WHEN CAST(qtrly_estabs AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(CAST(qtrly_estabs AS DOUBLE) AS DOUBLE), 0.0) + coalesce(CAST(estabs_l1 AS DOUBLE), 0.0) + coalesce(CAST(estabs_l2 AS DOUBLE), 0.0) + coalesce(CAST(estabs_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN CAST(qtrly_estabs AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END)) ELSE 0.0 END) + (CASE WHEN estabs_l1 IS NOT NULL THEN (CAST(estabs_l1 AS DOUBLE) - (CASE WHEN ((CASE WHEN CAST(qtrly_estabs AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(CAST(qtrly_estabs AS DOUBLE) AS DOUBLE), 0.0) + coalesce(CAST(estabs_l1 AS DOUBLE), 0.0) + coalesce(CAST(estabs_l2 AS DOUBLE), 0.0) + coalesce(CAST(estabs_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN CAST(qtrly_estabs AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END)) * (CAST(estabs_l1 AS DOUBLE) - (CASE WHEN ((CASE WHEN CAST(qtrly_estabs AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(CAST(qtrly_estabs AS DOUBLE) AS DOUBLE), 0.0) + coalesce(CAST(estabs_l1 AS DOUBLE), 0.0) + coalesce(CAST(estabs_l2 AS DOUBLE), 0.0) + coalesce(CAST(estabs_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN CAST(qtrly_estabs AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END)) ELSE 0.0 END) + (CASE WHEN estabs_l2 IS NOT NULL THEN (CAST(estabs_l2 AS DOUBLE) - (CASE WHEN ((CASE WHEN CAST(qtrly_estabs AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(CAST(qtrly_estabs AS DOUBLE) AS DOUBLE), 0.0) + coalesce(CAST(estabs_l1 AS DOUBLE), 0.0) + coalesce(CAST(estabs_l2 AS DOUBLE), 0.0) + coalesce(CAST(estabs_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN CAST(qtrly_estabs AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END)) * (CAST(estabs_l2 AS DOUBLE) - (CASE WHEN ((CASE WHEN CAST(qtrly_estabs AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(CAST(qtrly_estabs AS DOUBLE) AS DOUBLE), 0.0) + coalesce(CAST(estabs_l1 AS DOUBLE), 0.0) + coalesce(CAST(estabs_l2 AS DOUBLE), 0.0) + coalesce(CAST(estabs_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN CAST(qtrly_estabs AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END)) ELSE 0.0 END) + (CASE WHEN estabs_l3 IS NOT NULL THEN (CAST(estabs_l3 AS DOUBLE) - (CASE WHEN ((CASE WHEN CAST(qtrly_estabs AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(CAST(qtrly_estabs AS DOUBLE) AS DOUBLE), 0.0) + coalesce(CAST(estabs_l1 AS DOUBLE), 0.0) + coalesce(CAST(estabs_l2 AS DOUBLE), 0.0) + coalesce(CAST(estabs_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN CAST(qtrly_estabs AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END)) * (CAST(estabs_l3 AS DOUBLE) - (CASE WHEN ((CASE WHEN CAST(qtrly_estabs AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(CAST(qtrly_estabs AS DOUBLE) AS DOUBLE), 0.0) + coalesce(CAST(estabs_l1 AS DOUBLE), 0.0) + coalesce(CAST(estabs_l2 AS DOUBLE), 0.0) + coalesce(CAST(estabs_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN CAST(qtrly_estabs AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END)) ELSE 0.0 END)) / CAST(((CASE WHEN CAST(qtrly_estabs AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN estabs_l3 IS NOT NULL THEN 1 ELSE 0 END)) - 1 AS DOUBLE)) END) END AS estabs_std4, employment_l1 AS employment_lag1, employment_l4 AS employment_lag4, CASE WHEN employment_l1 > 0 THEN 100.0 * (CAST(avg_monthly_employment AS DOUBLE) - employment_l1) / employment_l1 END AS employment_qoq, CASE WHEN employment_l4 > 0 THEN 100.0 * (CAST(avg_monthly_employment AS DOUBLE) - employment_l4) / employment_l4 END AS employment_yoy, CASE WHEN (CASE WHEN CAST(avg_monthly_employment AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l3 IS NOT NULL THEN 1 ELSE 0 END) >= 2 THEN (CASE WHEN ((CASE WHEN CAST(avg_monthly_employment AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(CAST(avg_monthly_employment AS DOUBLE) AS DOUBLE), 0.0) + coalesce(CAST(employment_l1 AS DOUBLE), 0.0) + coalesce(CAST(employment_l2 AS DOUBLE), 0.0) + coalesce(CAST(employment_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN CAST(avg_monthly_employment AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END) END AS employment_mean4, CASE WHEN (CASE WHEN CAST(avg_monthly_employment AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l3 IS NOT NULL THEN 1 ELSE 0 END) >= 3 THEN (CASE WHEN ((CASE WHEN CAST(avg_monthly_employment AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l3 IS NOT NULL THEN 1 ELSE 0 END)) >= 2 THEN sqrt(((CASE WHEN CAST(avg_monthly_employment AS DOUBLE) IS NOT NULL THEN (CAST(CAST(avg_monthly_employment AS DOUBLE) AS DOUBLE) - (CASE WHEN ((CASE WHEN CAST(avg_monthly_employment AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(CAST(avg_monthly_employment AS DOUBLE) AS DOUBLE), 0.0) + coalesce(CAST(employment_l1 AS DOUBLE), 0.0) + coalesce(CAST(employment_l2 AS DOUBLE), 0.0) + coalesce(CAST(employment_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN CAST(avg_monthly_employment AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END)) * (CAST(CAST(avg_monthly_employment AS DOUBLE) AS DOUBLE) - (CASE WHEN ((CASE WHEN CAST(avg_monthly_employment AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(CAST(avg_monthly_employment AS DOUBLE) AS DOUBLE), 0.0) + coalesce(CAST(employment_l1 AS DOUBLE), 0.0) + coalesce(CAST(employment_l2 AS DOUBLE), 0.0) + coalesce(CAST(employment_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN CAST(avg_monthly_employment AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END)) ELSE 0.0 END) + (CASE WHEN employment_l1 IS NOT NULL THEN (CAST(employment_l1 AS DOUBLE) - (CASE WHEN ((CASE WHEN CAST(avg_monthly_employment AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(CAST(avg_monthly_employment AS DOUBLE) AS DOUBLE), 0.0) + coalesce(CAST(employment_l1 AS DOUBLE), 0.0) + coalesce(CAST(employment_l2 AS DOUBLE), 0.0) + coalesce(CAST(employment_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN CAST(avg_monthly_employment AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END)) * (CAST(employment_l1 AS DOUBLE) - (CASE WHEN ((CASE WHEN CAST(avg_monthly_employment AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(CAST(avg_monthly_employment AS DOUBLE) AS DOUBLE), 0.0) + coalesce(CAST(employment_l1 AS DOUBLE), 0.0) + coalesce(CAST(employment_l2 AS DOUBLE), 0.0) + coalesce(CAST(employment_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN CAST(avg_monthly_employment AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END)) ELSE 0.0 END) + (CASE WHEN employment_l2 IS NOT NULL THEN (CAST(employment_l2 AS DOUBLE) - (CASE WHEN ((CASE WHEN CAST(avg_monthly_employment AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(CAST(avg_monthly_employment AS DOUBLE) AS DOUBLE), 0.0) + coalesce(CAST(employment_l1 AS DOUBLE), 0.0) + coalesce(CAST(employment_l2 AS DOUBLE), 0.0) + coalesce(CAST(employment_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN CAST(avg_monthly_employment AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END)) * (CAST(employment_l2 AS DOUBLE) - (CASE WHEN ((CASE WHEN CAST(avg_monthly_employment AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(CAST(avg_monthly_employment AS DOUBLE) AS DOUBLE), 0.0) + coalesce(CAST(employment_l1 AS DOUBLE), 0.0) + coalesce(CAST(employment_l2 AS DOUBLE), 0.0) + coalesce(CAST(employment_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN CAST(avg_monthly_employment AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END)) ELSE 0.0 END) + (CASE WHEN employment_l3 IS NOT NULL THEN (CAST(employment_l3 AS DOUBLE) - (CASE WHEN ((CASE WHEN CAST(avg_monthly_employment AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(CAST(avg_monthly_employment AS DOUBLE) AS DOUBLE), 0.0) + coalesce(CAST(employment_l1 AS DOUBLE), 0.0) + coalesce(CAST(employment_l2 AS DOUBLE), 0.0) + coalesce(CAST(employment_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN CAST(avg_monthly_employment AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END)) * (CAST(employment_l3 AS DOUBLE) - (CASE WHEN ((CASE WHEN CAST(avg_monthly_employment AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(CAST(avg_monthly_employment AS DOUBLE) AS DOUBLE), 0.0) + coalesce(CAST(employment_l1 AS DOUBLE), 0.0) + coalesce(CAST(employment_l2 AS DOUBLE), 0.0) + coalesce(CAST(employment_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN CAST(avg_monthly_employment AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END)) ELSE 0.0 END)) / CAST(((CASE WHEN CAST(avg_monthly_employment AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN employment_l3 IS NOT NULL THEN 1 ELSE 0 END)) - 1 AS DOUBLE)) END) END AS employment_std4, wages_l1 AS wages_lag1, wages_l4 AS wages_lag4, CASE WHEN wages_l1 > 0 THEN 100.0 * (CAST(total_qtrly_wages AS DOUBLE) - wages_l1) / wages_l1 END AS wages_qoq, CASE WHEN wages_l4 > 0 THEN 100.0 * (CAST(total_qtrly_wages AS DOUBLE) - wages_l4) / wages_l4 END AS wages_yoy, CASE WHEN (CASE WHEN CAST(total_qtrly_wages AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l3 IS NOT NULL THEN 1 ELSE 0 END) >= 2 THEN (CASE WHEN ((CASE WHEN CAST(total_qtrly_wages AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(CAST(total_qtrly_wages AS DOUBLE) AS DOUBLE), 0.0) + coalesce(CAST(wages_l1 AS DOUBLE), 0.0) + coalesce(CAST(wages_l2 AS DOUBLE), 0.0) + coalesce(CAST(wages_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN CAST(total_qtrly_wages AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END) END AS wages_mean4, CASE WHEN (CASE WHEN CAST(total_qtrly_wages AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l3 IS NOT NULL THEN 1 ELSE 0 END) >= 3 THEN (CASE WHEN ((CASE WHEN CAST(total_qtrly_wages AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l3 IS NOT NULL THEN 1 ELSE 0 END)) >= 2 THEN sqrt(((CASE WHEN CAST(total_qtrly_wages AS DOUBLE) IS NOT NULL THEN (CAST(CAST(total_qtrly_wages AS DOUBLE) AS DOUBLE) - (CASE WHEN ((CASE WHEN CAST(total_qtrly_wages AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(CAST(total_qtrly_wages AS DOUBLE) AS DOUBLE), 0.0) + coalesce(CAST(wages_l1 AS DOUBLE), 0.0) + coalesce(CAST(wages_l2 AS DOUBLE), 0.0) + coalesce(CAST(wages_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN CAST(total_qtrly_wages AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END)) * (CAST(CAST(total_qtrly_wages AS DOUBLE) AS DOUBLE) - (CASE WHEN ((CASE WHEN CAST(total_qtrly_wages AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(CAST(total_qtrly_wages AS DOUBLE) AS DOUBLE), 0.0) + coalesce(CAST(wages_l1 AS DOUBLE), 0.0) + coalesce(CAST(wages_l2 AS DOUBLE), 0.0) + coalesce(CAST(wages_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN CAST(total_qtrly_wages AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END)) ELSE 0.0 END) + (CASE WHEN wages_l1 IS NOT NULL THEN (CAST(wages_l1 AS DOUBLE) - (CASE WHEN ((CASE WHEN CAST(total_qtrly_wages AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(CAST(total_qtrly_wages AS DOUBLE) AS DOUBLE), 0.0) + coalesce(CAST(wages_l1 AS DOUBLE), 0.0) + coalesce(CAST(wages_l2 AS DOUBLE), 0.0) + coalesce(CAST(wages_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN CAST(total_qtrly_wages AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END)) * (CAST(wages_l1 AS DOUBLE) - (CASE WHEN ((CASE WHEN CAST(total_qtrly_wages AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(CAST(total_qtrly_wages AS DOUBLE) AS DOUBLE), 0.0) + coalesce(CAST(wages_l1 AS DOUBLE), 0.0) + coalesce(CAST(wages_l2 AS DOUBLE), 0.0) + coalesce(CAST(wages_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN CAST(total_qtrly_wages AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END)) ELSE 0.0 END) + (CASE WHEN wages_l2 IS NOT NULL THEN (CAST(wages_l2 AS DOUBLE) - (CASE WHEN ((CASE WHEN CAST(total_qtrly_wages AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(CAST(total_qtrly_wages AS DOUBLE) AS DOUBLE), 0.0) + coalesce(CAST(wages_l1 AS DOUBLE), 0.0) + coalesce(CAST(wages_l2 AS DOUBLE), 0.0) + coalesce(CAST(wages_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN CAST(total_qtrly_wages AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END)) * (CAST(wages_l2 AS DOUBLE) - (CASE WHEN ((CASE WHEN CAST(total_qtrly_wages AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(CAST(total_qtrly_wages AS DOUBLE) AS DOUBLE), 0.0) + coalesce(CAST(wages_l1 AS DOUBLE), 0.0) + coalesce(CAST(wages_l2 AS DOUBLE), 0.0) + coalesce(CAST(wages_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN CAST(total_qtrly_wages AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END)) ELSE 0.0 END) + (CASE WHEN wages_l3 IS NOT NULL THEN (CAST(wages_l3 AS DOUBLE) - (CASE WHEN ((CASE WHEN CAST(total_qtrly_wages AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(CAST(total_qtrly_wages AS DOUBLE) AS DOUBLE), 0.0) + coalesce(CAST(wages_l1 AS DOUBLE), 0.0) + coalesce(CAST(wages_l2 AS DOUBLE), 0.0) + coalesce(CAST(wages_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN CAST(total_qtrly_wages AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END)) * (CAST(wages_l3 AS DOUBLE) - (CASE WHEN ((CASE WHEN CAST(total_qtrly_wages AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(CAST(total_qtrly_wages AS DOUBLE) AS DOUBLE), 0.0) + coalesce(CAST(wages_l1 AS DOUBLE), 0.0) + coalesce(CAST(wages_l2 AS DOUBLE), 0.0) + coalesce(CAST(wages_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN CAST(total_qtrly_wages AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END)) ELSE 0.0 END)) / CAST(((CASE WHEN CAST(total_qtrly_wages AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wages_l3 IS NOT NULL THEN 1 ELSE 0 END)) - 1 AS DOUBLE)) END) END AS wages_std4, avg_wkly_wage_l1 AS avg_wkly_wage_lag1, avg_wkly_wage_l4 AS avg_wkly_wage_lag4, CASE WHEN avg_wkly_wage_l1 > 0 THEN 100.0 * (CAST(avg_wkly_wage AS DOUBLE) - avg_wkly_wage_l1) / avg_wkly_wage_l1 END AS avg_wkly_wage_qoq, CASE WHEN avg_wkly_wage_l4 > 0 THEN 100.0 * (CAST(avg_wkly_wage AS DOUBLE) - avg_wkly_wage_l4) / avg_wkly_wage_l4 END AS avg_wkly_wage_yoy, CASE WHEN (CASE WHEN CAST(avg_wkly_wage AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l3 IS NOT NULL THEN 1 ELSE 0 END) >= 2 THEN (CASE WHEN ((CASE WHEN CAST(avg_wkly_wage AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(CAST(avg_wkly_wage AS DOUBLE) AS DOUBLE), 0.0) + coalesce(CAST(avg_wkly_wage_l1 AS DOUBLE), 0.0) + coalesce(CAST(avg_wkly_wage_l2 AS DOUBLE), 0.0) + coalesce(CAST(avg_wkly_wage_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN CAST(avg_wkly_wage AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END) END AS avg_wkly_wage_mean4, CASE WHEN (CASE WHEN CAST(avg_wkly_wage AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l3 IS NOT NULL THEN 1 ELSE 0 END) >= 3 THEN (CASE WHEN ((CASE WHEN CAST(avg_wkly_wage AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l3 IS NOT NULL THEN 1 ELSE 0 END)) >= 2 THEN sqrt(((CASE WHEN CAST(avg_wkly_wage AS DOUBLE) IS NOT NULL THEN (CAST(CAST(avg_wkly_wage AS DOUBLE) AS DOUBLE) - (CASE WHEN ((CASE WHEN CAST(avg_wkly_wage AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(CAST(avg_wkly_wage AS DOUBLE) AS DOUBLE), 0.0) + coalesce(CAST(avg_wkly_wage_l1 AS DOUBLE), 0.0) + coalesce(CAST(avg_wkly_wage_l2 AS DOUBLE), 0.0) + coalesce(CAST(avg_wkly_wage_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN CAST(avg_wkly_wage AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END)) * (CAST(CAST(avg_wkly_wage AS DOUBLE) AS DOUBLE) - (CASE WHEN ((CASE WHEN CAST(avg_wkly_wage AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(CAST(avg_wkly_wage AS DOUBLE) AS DOUBLE), 0.0) + coalesce(CAST(avg_wkly_wage_l1 AS DOUBLE), 0.0) + coalesce(CAST(avg_wkly_wage_l2 AS DOUBLE), 0.0) + coalesce(CAST(avg_wkly_wage_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN CAST(avg_wkly_wage AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END)) ELSE 0.0 END) + (CASE WHEN avg_wkly_wage_l1 IS NOT NULL THEN (CAST(avg_wkly_wage_l1 AS DOUBLE) - (CASE WHEN ((CASE WHEN CAST(avg_wkly_wage AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(CAST(avg_wkly_wage AS DOUBLE) AS DOUBLE), 0.0) + coalesce(CAST(avg_wkly_wage_l1 AS DOUBLE), 0.0) + coalesce(CAST(avg_wkly_wage_l2 AS DOUBLE), 0.0) + coalesce(CAST(avg_wkly_wage_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN CAST(avg_wkly_wage AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END)) * (CAST(avg_wkly_wage_l1 AS DOUBLE) - (CASE WHEN ((CASE WHEN CAST(avg_wkly_wage AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(CAST(avg_wkly_wage AS DOUBLE) AS DOUBLE), 0.0) + coalesce(CAST(avg_wkly_wage_l1 AS DOUBLE), 0.0) + coalesce(CAST(avg_wkly_wage_l2 AS DOUBLE), 0.0) + coalesce(CAST(avg_wkly_wage_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN CAST(avg_wkly_wage AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END)) ELSE 0.0 END) + (CASE WHEN avg_wkly_wage_l2 IS NOT NULL THEN (CAST(avg_wkly_wage_l2 AS DOUBLE) - (CASE WHEN ((CASE WHEN CAST(avg_wkly_wage AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(CAST(avg_wkly_wage AS DOUBLE) AS DOUBLE), 0.0) + coalesce(CAST(avg_wkly_wage_l1 AS DOUBLE), 0.0) + coalesce(CAST(avg_wkly_wage_l2 AS DOUBLE), 0.0) + coalesce(CAST(avg_wkly_wage_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN CAST(avg_wkly_wage AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END)) * (CAST(avg_wkly_wage_l2 AS DOUBLE) - (CASE WHEN ((CASE WHEN CAST(avg_wkly_wage AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(CAST(avg_wkly_wage AS DOUBLE) AS DOUBLE), 0.0) + coalesce(CAST(avg_wkly_wage_l1 AS DOUBLE), 0.0) + coalesce(CAST(avg_wkly_wage_l2 AS DOUBLE), 0.0) + coalesce(CAST(avg_wkly_wage_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN CAST(avg_wkly_wage AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END)) ELSE 0.0 END) + (CASE WHEN avg_wkly_wage_l3 IS NOT NULL THEN (CAST(avg_wkly_wage_l3 AS DOUBLE) - (CASE WHEN ((CASE WHEN CAST(avg_wkly_wage AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(CAST(avg_wkly_wage AS DOUBLE) AS DOUBLE), 0.0) + coalesce(CAST(avg_wkly_wage_l1 AS DOUBLE), 0.0) + coalesce(CAST(avg_wkly_wage_l2 AS DOUBLE), 0.0) + coalesce(CAST(avg_wkly_wage_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN CAST(avg_wkly_wage AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END)) * (CAST(avg_wkly_wage_l3 AS DOUBLE) - (CASE WHEN ((CASE WHEN CAST(avg_wkly_wage AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(CAST(avg_wkly_wage AS DOUBLE) AS DOUBLE), 0.0) + coalesce(CAST(avg_wkly_wage_l1 AS DOUBLE), 0.0) + coalesce(CAST(avg_wkly_wage_l2 AS DOUBLE), 0.0) + coalesce(CAST(avg_wkly_wage_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN CAST(avg_wkly_wage AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END)) ELSE 0.0 END)) / CAST(((CASE WHEN CAST(avg_wkly_wage AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN avg_wkly_wage_l3 IS NOT NULL THEN 1 ELSE 0 END)) - 1 AS DOUBLE)) END) END AS avg_wkly_wage_std4
    FROM (
      SELECT *, lag(CAST(qtrly_estabs AS DOUBLE), 1) OVER w AS estabs_l1, lag(CAST(qtrly_estabs AS DOUBLE), 2) OVER w AS estabs_l2, lag(CAST(qtrly_estabs AS DOUBLE), 3) OVER w AS estabs_l3, lag(CAST(qtrly_estabs AS DOUBLE), 4) OVER w AS estabs_l4, lag(CAST(avg_monthly_employment AS DOUBLE), 1) OVER w AS employment_l1, lag(CAST(avg_monthly_employment AS DOUBLE), 2) OVER w AS employment_l2, lag(CAST(avg_monthly_employment AS DOUBLE), 3) OVER w AS employment_l3, lag(CAST(avg_monthly_employment AS DOUBLE), 4) OVER w AS employment_l4, lag(CAST(total_qtrly_wages AS DOUBLE), 1) OVER w AS wages_l1, lag(CAST(total_qtrly_wages AS DOUBLE), 2) OVER w AS wages_l2, lag(CAST(total_qtrly_wages AS DOUBLE), 3) OVER w AS wages_l3, lag(CAST(total_qtrly_wages AS DOUBLE), 4) OVER w AS wages_l4, lag(CAST(avg_wkly_wage AS DOUBLE), 1) OVER w AS avg_wkly_wage_l1, lag(CAST(avg_wkly_wage AS DOUBLE), 2) OVER w AS avg_wkly_wage_l2, lag(CAST(avg_wkly_wage AS DOUBLE), 3) OVER w AS avg_wkly_wage_l3, lag(CAST(avg_wkly_wage AS DOUBLE), 4) OVER w AS avg_wkly_wage_l4
      FROM staged_panel
      WHERE qcew_industry_code IN (SELECT qcew_industry_code FROM dim_sectors)
      WINDOW w AS (PARTITION BY state_fips, county_fips, qcew_industry_code ORDER BY period_id ASC NULLS FIRST, qtrly_estabs ASC NULLS FIRST, avg_monthly_employment ASC NULLS FIRST, total_qtrly_wages ASC NULLS FIRST, avg_wkly_wage ASC NULLS FIRST, oty_qtrly_estabs_pct_chg ASC NULLS FIRST, oty_total_qtrly_wages_pct_chg ASC NULLS FIRST)
    ) a
    WINDOW w AS (PARTITION BY state_fips, county_fips, qcew_industry_code ORDER BY period_id ASC NULLS FIRST, qtrly_estabs ASC NULLS FIRST, avg_monthly_employment ASC NULLS FIRST, total_qtrly_wages ASC NULLS FIRST, avg_wkly_wage ASC NULLS FIRST, oty_qtrly_estabs_pct_chg ASC NULLS FIRST, oty_total_qtrly_wages_pct_chg ASC NULLS FIRST)
  ) b
  WINDOW w AS (PARTITION BY state_fips, county_fips, qcew_industry_code ORDER BY period_id ASC NULLS FIRST, qtrly_estabs ASC NULLS FIRST, avg_monthly_employment ASC NULLS FIRST, total_qtrly_wages ASC NULLS FIRST, avg_wkly_wage ASC NULLS FIRST, oty_qtrly_estabs_pct_chg ASC NULLS FIRST, oty_total_qtrly_wages_pct_chg ASC NULLS FIRST)
) c
