-- Growth scores: nine peer-ranked components and two exact weighted scores with tiers.
SELECT
  'qcew_growth_v1' AS scoring_version,
  TIMESTAMP '2025-10-01 00:00:00' AS scored_at,
  *,
  CASE WHEN n1 = 0 THEN 0.0 ELSE (CASE WHEN (n1) = 0 THEN NULL ELSE CAST((CASE WHEN ((35 * r_estabs_yoy + 15 * r_estabs_qoq + 15 * r_employment_qoq + 15 * r_wages_yoy + 20 * r_establishment_scale) < 0) <> ((n1) < 0) THEN -1 ELSE 1 END) * ((abs(CAST(35 * r_estabs_yoy + 15 * r_estabs_qoq + 15 * r_employment_qoq + 15 * r_wages_yoy + 20 * r_establishment_scale AS HUGEINT)) * 200 + abs(CAST(n1 AS HUGEINT))) // (2 * abs(CAST(n1 AS HUGEINT)))) AS DOUBLE) / 100 END) END AS ongoing_growth_score,
  CASE WHEN n1 = 0 THEN 0.0 ELSE (CASE WHEN (n1) = 0 THEN NULL ELSE CAST((CASE WHEN ((35 * r_estabs_4q_trend + 20 * r_estabs_acceleration + 20 * r_employment_4q_trend + 15 * r_estabs_stability + 10 * r_wages_yoy) < 0) <> ((n1) < 0) THEN -1 ELSE 1 END) * ((abs(CAST(35 * r_estabs_4q_trend + 20 * r_estabs_acceleration + 20 * r_employment_4q_trend + 15 * r_estabs_stability + 10 * r_wages_yoy AS HUGEINT)) * 200 + abs(CAST(n1 AS HUGEINT))) // (2 * abs(CAST(n1 AS HUGEINT)))) AS DOUBLE) / 100 END) END AS expected_growth_score
FROM (
  SELECT *,
  CASE WHEN n1 = 0 THEN 0.0 ELSE CAST(100 * r_estabs_yoy AS DOUBLE) / n1 END AS estabs_yoy_component_score,
  CASE WHEN n1 = 0 THEN 0.0 ELSE CAST(100 * r_estabs_qoq AS DOUBLE) / n1 END AS estabs_qoq_component_score,
  CASE WHEN n1 = 0 THEN 0.0 ELSE CAST(100 * r_employment_qoq AS DOUBLE) / n1 END AS employment_qoq_component_score,
  CASE WHEN n1 = 0 THEN 0.0 ELSE CAST(100 * r_wages_yoy AS DOUBLE) / n1 END AS wages_yoy_component_score,
  CASE WHEN n1 = 0 THEN 0.0 ELSE CAST(100 * r_establishment_scale AS DOUBLE) / n1 END AS establishment_scale_component_score,
  CASE WHEN n1 = 0 THEN 0.0 ELSE CAST(100 * r_estabs_4q_trend AS DOUBLE) / n1 END AS estabs_4q_trend_component_score,
  CASE WHEN n1 = 0 THEN 0.0 ELSE CAST(100 * r_estabs_acceleration AS DOUBLE) / n1 END AS estabs_acceleration_component_score,
  CASE WHEN n1 = 0 THEN 0.0 ELSE CAST(100 * r_employment_4q_trend AS DOUBLE) / n1 END AS employment_4q_trend_component_score,
  CASE WHEN n1 = 0 THEN 0.0 ELSE CAST(100 * r_estabs_stability AS DOUBLE) / n1 END AS estabs_stability_component_score
  FROM (
    SELECT *,
    rank() OVER (PARTITION BY period_id, qcew_industry_code ORDER BY v_estabs_yoy) - 1 AS r_estabs_yoy,
    rank() OVER (PARTITION BY period_id, qcew_industry_code ORDER BY v_estabs_qoq) - 1 AS r_estabs_qoq,
    rank() OVER (PARTITION BY period_id, qcew_industry_code ORDER BY v_employment_qoq) - 1 AS r_employment_qoq,
    rank() OVER (PARTITION BY period_id, qcew_industry_code ORDER BY v_wages_yoy) - 1 AS r_wages_yoy,
    rank() OVER (PARTITION BY period_id, qcew_industry_code ORDER BY v_establishment_scale) - 1 AS r_establishment_scale,
    rank() OVER (PARTITION BY period_id, qcew_industry_code ORDER BY v_estabs_4q_trend) - 1 AS r_estabs_4q_trend,
    rank() OVER (PARTITION BY period_id, qcew_industry_code ORDER BY v_estabs_acceleration) - 1 AS r_estabs_acceleration,
    rank() OVER (PARTITION BY period_id, qcew_industry_code ORDER BY v_employment_4q_trend) - 1 AS r_employment_4q_trend,
    rank() OVER (PARTITION BY period_id, qcew_industry_code ORDER BY v_estabs_stability) - 1 AS r_estabs_stability,
    count(*) OVER (PARTITION BY period_id, qcew_industry_code) - 1 AS n1
    FROM (
      SELECT *,
      round((CASE WHEN q_estabs_yoy[3] IS NOT NULL THEN least(CASE WHEN q_estabs_yoy[1] IS NOT NULL THEN greatest(coalesce(CAST(estabs_yoy_growth_raw AS DOUBLE), q_estabs_yoy[2], 0.0), q_estabs_yoy[1]) ELSE coalesce(CAST(estabs_yoy_growth_raw AS DOUBLE), q_estabs_yoy[2], 0.0) END, q_estabs_yoy[3]) ELSE CASE WHEN q_estabs_yoy[1] IS NOT NULL THEN greatest(coalesce(CAST(estabs_yoy_growth_raw AS DOUBLE), q_estabs_yoy[2], 0.0), q_estabs_yoy[1]) ELSE coalesce(CAST(estabs_yoy_growth_raw AS DOUBLE), q_estabs_yoy[2], 0.0) END END) * 1e9) / 1e9 AS v_estabs_yoy,
      round((CASE WHEN q_estabs_qoq[3] IS NOT NULL THEN least(CASE WHEN q_estabs_qoq[1] IS NOT NULL THEN greatest(coalesce(CAST(estabs_qoq_growth_raw AS DOUBLE), q_estabs_qoq[2], 0.0), q_estabs_qoq[1]) ELSE coalesce(CAST(estabs_qoq_growth_raw AS DOUBLE), q_estabs_qoq[2], 0.0) END, q_estabs_qoq[3]) ELSE CASE WHEN q_estabs_qoq[1] IS NOT NULL THEN greatest(coalesce(CAST(estabs_qoq_growth_raw AS DOUBLE), q_estabs_qoq[2], 0.0), q_estabs_qoq[1]) ELSE coalesce(CAST(estabs_qoq_growth_raw AS DOUBLE), q_estabs_qoq[2], 0.0) END END) * 1e9) / 1e9 AS v_estabs_qoq,
      round((CASE WHEN q_employment_qoq[3] IS NOT NULL THEN least(CASE WHEN q_employment_qoq[1] IS NOT NULL THEN greatest(coalesce(CAST(employment_qoq_growth_raw AS DOUBLE), q_employment_qoq[2], 0.0), q_employment_qoq[1]) ELSE coalesce(CAST(employment_qoq_growth_raw AS DOUBLE), q_employment_qoq[2], 0.0) END, q_employment_qoq[3]) ELSE CASE WHEN q_employment_qoq[1] IS NOT NULL THEN greatest(coalesce(CAST(employment_qoq_growth_raw AS DOUBLE), q_employment_qoq[2], 0.0), q_employment_qoq[1]) ELSE coalesce(CAST(employment_qoq_growth_raw AS DOUBLE), q_employment_qoq[2], 0.0) END END) * 1e9) / 1e9 AS v_employment_qoq,
      round((CASE WHEN q_wages_yoy[3] IS NOT NULL THEN least(CASE WHEN q_wages_yoy[1] IS NOT NULL THEN greatest(coalesce(CAST(wages_yoy_growth_raw AS DOUBLE), q_wages_yoy[2], 0.0), q_wages_yoy[1]) ELSE coalesce(CAST(wages_yoy_growth_raw AS DOUBLE), q_wages_yoy[2], 0.0) END, q_wages_yoy[3]) ELSE CASE WHEN q_wages_yoy[1] IS NOT NULL THEN greatest(coalesce(CAST(wages_yoy_growth_raw AS DOUBLE), q_wages_yoy[2], 0.0), q_wages_yoy[1]) ELSE coalesce(CAST(wages_yoy_growth_raw AS DOUBLE), q_wages_yoy[2], 0.0) END END) * 1e9) / 1e9 AS v_wages_yoy,
      round((CASE WHEN q_establishment_scale[3] IS NOT NULL THEN least(CASE WHEN q_establishment_scale[1] IS NOT NULL THEN greatest(coalesce(CAST(establishment_scale_raw AS DOUBLE), q_establishment_scale[2], 0.0), q_establishment_scale[1]) ELSE coalesce(CAST(establishment_scale_raw AS DOUBLE), q_establishment_scale[2], 0.0) END, q_establishment_scale[3]) ELSE CASE WHEN q_establishment_scale[1] IS NOT NULL THEN greatest(coalesce(CAST(establishment_scale_raw AS DOUBLE), q_establishment_scale[2], 0.0), q_establishment_scale[1]) ELSE coalesce(CAST(establishment_scale_raw AS DOUBLE), q_establishment_scale[2], 0.0) END END) * 1e9) / 1e9 AS v_establishment_scale,
      round((CASE WHEN q_estabs_4q_trend[3] IS NOT NULL THEN least(CASE WHEN q_estabs_4q_trend[1] IS NOT NULL THEN greatest(coalesce(CAST(estabs_4q_trend_raw AS DOUBLE), q_estabs_4q_trend[2], 0.0), q_estabs_4q_trend[1]) ELSE coalesce(CAST(estabs_4q_trend_raw AS DOUBLE), q_estabs_4q_trend[2], 0.0) END, q_estabs_4q_trend[3]) ELSE CASE WHEN q_estabs_4q_trend[1] IS NOT NULL THEN greatest(coalesce(CAST(estabs_4q_trend_raw AS DOUBLE), q_estabs_4q_trend[2], 0.0), q_estabs_4q_trend[1]) ELSE coalesce(CAST(estabs_4q_trend_raw AS DOUBLE), q_estabs_4q_trend[2], 0.0) END END) * 1e9) / 1e9 AS v_estabs_4q_trend,
      round((CASE WHEN q_estabs_acceleration[3] IS NOT NULL THEN least(CASE WHEN q_estabs_acceleration[1] IS NOT NULL THEN greatest(coalesce(CAST(estabs_growth_acceleration_raw AS DOUBLE), q_estabs_acceleration[2], 0.0), q_estabs_acceleration[1]) ELSE coalesce(CAST(estabs_growth_acceleration_raw AS DOUBLE), q_estabs_acceleration[2], 0.0) END, q_estabs_acceleration[3]) ELSE CASE WHEN q_estabs_acceleration[1] IS NOT NULL THEN greatest(coalesce(CAST(estabs_growth_acceleration_raw AS DOUBLE), q_estabs_acceleration[2], 0.0), q_estabs_acceleration[1]) ELSE coalesce(CAST(estabs_growth_acceleration_raw AS DOUBLE), q_estabs_acceleration[2], 0.0) END END) * 1e9) / 1e9 AS v_estabs_acceleration,
      round((CASE WHEN q_employment_4q_trend[3] IS NOT NULL THEN least(CASE WHEN q_employment_4q_trend[1] IS NOT NULL THEN greatest(coalesce(CAST(employment_4q_trend_raw AS DOUBLE), q_employment_4q_trend[2], 0.0), q_employment_4q_trend[1]) ELSE coalesce(CAST(employment_4q_trend_raw AS DOUBLE), q_employment_4q_trend[2], 0.0) END, q_employment_4q_trend[3]) ELSE CASE WHEN q_employment_4q_trend[1] IS NOT NULL THEN greatest(coalesce(CAST(employment_4q_trend_raw AS DOUBLE), q_employment_4q_trend[2], 0.0), q_employment_4q_trend[1]) ELSE coalesce(CAST(employment_4q_trend_raw AS DOUBLE), q_employment_4q_trend[2], 0.0) END END) * 1e9) / 1e9 AS v_employment_4q_trend,
      round((CASE WHEN q_estabs_stability[3] IS NOT NULL THEN least(CASE WHEN q_estabs_stability[1] IS NOT NULL THEN greatest(coalesce(CAST(estabs_stability_raw AS DOUBLE), q_estabs_stability[2], 0.0), q_estabs_stability[1]) ELSE coalesce(CAST(estabs_stability_raw AS DOUBLE), q_estabs_stability[2], 0.0) END, q_estabs_stability[3]) ELSE CASE WHEN q_estabs_stability[1] IS NOT NULL THEN greatest(coalesce(CAST(estabs_stability_raw AS DOUBLE), q_estabs_stability[2], 0.0), q_estabs_stability[1]) ELSE coalesce(CAST(estabs_stability_raw AS DOUBLE), q_estabs_stability[2], 0.0) END END) * 1e9) / 1e9 AS v_estabs_stability
      FROM (
        SELECT *,
        quantile_cont(estabs_yoy_growth_raw, [0.05, 0.5, 0.95]) OVER p AS q_estabs_yoy,
    quantile_cont(estabs_qoq_growth_raw, [0.05, 0.5, 0.95]) OVER p AS q_estabs_qoq,
    quantile_cont(employment_qoq_growth_raw, [0.05, 0.5, 0.95]) OVER p AS q_employment_qoq,
    quantile_cont(wages_yoy_growth_raw, [0.05, 0.5, 0.95]) OVER p AS q_wages_yoy,
    quantile_cont(establishment_scale_raw, [0.05, 0.5, 0.95]) OVER p AS q_establishment_scale,
    quantile_cont(estabs_4q_trend_raw, [0.05, 0.5, 0.95]) OVER p AS q_estabs_4q_trend,
    quantile_cont(estabs_growth_acceleration_raw, [0.05, 0.5, 0.95]) OVER p AS q_estabs_acceleration,
    quantile_cont(employment_4q_trend_raw, [0.05, 0.5, 0.95]) OVER p AS q_employment_4q_trend,
    quantile_cont(estabs_stability_raw, [0.05, 0.5, 0.95]) OVER p AS q_estabs_stability
        FROM (
          SELECT *,
            oty_qtrly_estabs_pct_chg AS estabs_yoy_growth_raw,
            estabs_qoq_pct_chg AS estabs_qoq_growth_raw,
            employment_qoq_pct_chg AS employment_qoq_growth_raw,
            oty_total_qtrly_wages_pct_chg AS wages_yoy_growth_raw,
            CAST(qtrly_estabs AS DOUBLE) AS establishment_scale_raw,
            CASE WHEN lag(estabs_4q_avg) OVER w <> 0 THEN 100.0 * (estabs_4q_avg - lag(estabs_4q_avg) OVER w) / lag(estabs_4q_avg) OVER w END AS estabs_4q_trend_raw,
            estabs_qoq_pct_chg - lag(estabs_qoq_pct_chg) OVER w AS estabs_growth_acceleration_raw,
            CASE WHEN lag(employment_4q_avg) OVER w <> 0 THEN 100.0 * (employment_4q_avg - lag(employment_4q_avg) OVER w) / lag(employment_4q_avg) OVER w END AS employment_4q_trend_raw,
            (CASE WHEN ((CASE WHEN estabs_qoq_pct_chg IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l3 IS NOT NULL THEN 1 ELSE 0 END)) >= 2 THEN sqrt(((CASE WHEN estabs_qoq_pct_chg IS NOT NULL THEN (CAST(estabs_qoq_pct_chg AS DOUBLE) - (CASE WHEN ((CASE WHEN estabs_qoq_pct_chg IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(estabs_qoq_pct_chg AS DOUBLE), 0.0) + coalesce(CAST(q_l1 AS DOUBLE), 0.0) + coalesce(CAST(q_l2 AS DOUBLE), 0.0) + coalesce(CAST(q_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN estabs_qoq_pct_chg IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END)) * (CAST(estabs_qoq_pct_chg AS DOUBLE) - (CASE WHEN ((CASE WHEN estabs_qoq_pct_chg IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(estabs_qoq_pct_chg AS DOUBLE), 0.0) + coalesce(CAST(q_l1 AS DOUBLE), 0.0) + coalesce(CAST(q_l2 AS DOUBLE), 0.0) + coalesce(CAST(q_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN estabs_qoq_pct_chg IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END)) ELSE 0.0 END) + (CASE WHEN q_l1 IS NOT NULL THEN (CAST(q_l1 AS DOUBLE) - (CASE WHEN ((CASE WHEN estabs_qoq_pct_chg IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(estabs_qoq_pct_chg AS DOUBLE), 0.0) + coalesce(CAST(q_l1 AS DOUBLE), 0.0) + coalesce(CAST(q_l2 AS DOUBLE), 0.0) + coalesce(CAST(q_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN estabs_qoq_pct_chg IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END)) * (CAST(q_l1 AS DOUBLE) - (CASE WHEN ((CASE WHEN estabs_qoq_pct_chg IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(estabs_qoq_pct_chg AS DOUBLE), 0.0) + coalesce(CAST(q_l1 AS DOUBLE), 0.0) + coalesce(CAST(q_l2 AS DOUBLE), 0.0) + coalesce(CAST(q_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN estabs_qoq_pct_chg IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END)) ELSE 0.0 END) + (CASE WHEN q_l2 IS NOT NULL THEN (CAST(q_l2 AS DOUBLE) - (CASE WHEN ((CASE WHEN estabs_qoq_pct_chg IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(estabs_qoq_pct_chg AS DOUBLE), 0.0) + coalesce(CAST(q_l1 AS DOUBLE), 0.0) + coalesce(CAST(q_l2 AS DOUBLE), 0.0) + coalesce(CAST(q_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN estabs_qoq_pct_chg IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END)) * (CAST(q_l2 AS DOUBLE) - (CASE WHEN ((CASE WHEN estabs_qoq_pct_chg IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(estabs_qoq_pct_chg AS DOUBLE), 0.0) + coalesce(CAST(q_l1 AS DOUBLE), 0.0) + coalesce(CAST(q_l2 AS DOUBLE), 0.0) + coalesce(CAST(q_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN estabs_qoq_pct_chg IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END)) ELSE 0.0 END) + (CASE WHEN q_l3 IS NOT NULL THEN (CAST(q_l3 AS DOUBLE) - (CASE WHEN ((CASE WHEN estabs_qoq_pct_chg IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(estabs_qoq_pct_chg AS DOUBLE), 0.0) + coalesce(CAST(q_l1 AS DOUBLE), 0.0) + coalesce(CAST(q_l2 AS DOUBLE), 0.0) + coalesce(CAST(q_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN estabs_qoq_pct_chg IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END)) * (CAST(q_l3 AS DOUBLE) - (CASE WHEN ((CASE WHEN estabs_qoq_pct_chg IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(estabs_qoq_pct_chg AS DOUBLE), 0.0) + coalesce(CAST(q_l1 AS DOUBLE), 0.0) + coalesce(CAST(q_l2 AS DOUBLE), 0.0) + coalesce(CAST(q_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN estabs_qoq_pct_chg IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END)) ELSE 0.0 END)) / CAST(((CASE WHEN estabs_qoq_pct_chg IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l3 IS NOT NULL THEN 1 ELSE 0 END)) - 1 AS DOUBLE)) END) AS estabs_qoq_volatility_4q,
            -(CASE WHEN ((CASE WHEN estabs_qoq_pct_chg IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l3 IS NOT NULL THEN 1 ELSE 0 END)) >= 2 THEN sqrt(((CASE WHEN estabs_qoq_pct_chg IS NOT NULL THEN (CAST(estabs_qoq_pct_chg AS DOUBLE) - (CASE WHEN ((CASE WHEN estabs_qoq_pct_chg IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(estabs_qoq_pct_chg AS DOUBLE), 0.0) + coalesce(CAST(q_l1 AS DOUBLE), 0.0) + coalesce(CAST(q_l2 AS DOUBLE), 0.0) + coalesce(CAST(q_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN estabs_qoq_pct_chg IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END)) * (CAST(estabs_qoq_pct_chg AS DOUBLE) - (CASE WHEN ((CASE WHEN estabs_qoq_pct_chg IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(estabs_qoq_pct_chg AS DOUBLE), 0.0) + coalesce(CAST(q_l1 AS DOUBLE), 0.0) + coalesce(CAST(q_l2 AS DOUBLE), 0.0) + coalesce(CAST(q_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN estabs_qoq_pct_chg IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END)) ELSE 0.0 END) + (CASE WHEN q_l1 IS NOT NULL THEN (CAST(q_l1 AS DOUBLE) - (CASE WHEN ((CASE WHEN estabs_qoq_pct_chg IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(estabs_qoq_pct_chg AS DOUBLE), 0.0) + coalesce(CAST(q_l1 AS DOUBLE), 0.0) + coalesce(CAST(q_l2 AS DOUBLE), 0.0) + coalesce(CAST(q_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN estabs_qoq_pct_chg IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END)) * (CAST(q_l1 AS DOUBLE) - (CASE WHEN ((CASE WHEN estabs_qoq_pct_chg IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(estabs_qoq_pct_chg AS DOUBLE), 0.0) + coalesce(CAST(q_l1 AS DOUBLE), 0.0) + coalesce(CAST(q_l2 AS DOUBLE), 0.0) + coalesce(CAST(q_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN estabs_qoq_pct_chg IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END)) ELSE 0.0 END) + (CASE WHEN q_l2 IS NOT NULL THEN (CAST(q_l2 AS DOUBLE) - (CASE WHEN ((CASE WHEN estabs_qoq_pct_chg IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(estabs_qoq_pct_chg AS DOUBLE), 0.0) + coalesce(CAST(q_l1 AS DOUBLE), 0.0) + coalesce(CAST(q_l2 AS DOUBLE), 0.0) + coalesce(CAST(q_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN estabs_qoq_pct_chg IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END)) * (CAST(q_l2 AS DOUBLE) - (CASE WHEN ((CASE WHEN estabs_qoq_pct_chg IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(estabs_qoq_pct_chg AS DOUBLE), 0.0) + coalesce(CAST(q_l1 AS DOUBLE), 0.0) + coalesce(CAST(q_l2 AS DOUBLE), 0.0) + coalesce(CAST(q_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN estabs_qoq_pct_chg IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END)) ELSE 0.0 END) + (CASE WHEN q_l3 IS NOT NULL THEN (CAST(q_l3 AS DOUBLE) - (CASE WHEN ((CASE WHEN estabs_qoq_pct_chg IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(estabs_qoq_pct_chg AS DOUBLE), 0.0) + coalesce(CAST(q_l1 AS DOUBLE), 0.0) + coalesce(CAST(q_l2 AS DOUBLE), 0.0) + coalesce(CAST(q_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN estabs_qoq_pct_chg IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END)) * (CAST(q_l3 AS DOUBLE) - (CASE WHEN ((CASE WHEN estabs_qoq_pct_chg IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l3 IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN (coalesce(CAST(estabs_qoq_pct_chg AS DOUBLE), 0.0) + coalesce(CAST(q_l1 AS DOUBLE), 0.0) + coalesce(CAST(q_l2 AS DOUBLE), 0.0) + coalesce(CAST(q_l3 AS DOUBLE), 0.0)) / CAST(((CASE WHEN estabs_qoq_pct_chg IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l3 IS NOT NULL THEN 1 ELSE 0 END)) AS DOUBLE) END)) ELSE 0.0 END)) / CAST(((CASE WHEN estabs_qoq_pct_chg IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN q_l3 IS NOT NULL THEN 1 ELSE 0 END)) - 1 AS DOUBLE)) END) AS estabs_stability_raw
          FROM (SELECT *, lag(estabs_qoq_pct_chg, 1) OVER w AS q_l1, lag(estabs_qoq_pct_chg, 2) OVER w AS q_l2, lag(estabs_qoq_pct_chg, 3) OVER w AS q_l3
                FROM growth_features WHERE sector_code IS NOT NULL WINDOW w AS (PARTITION BY state_fips, county_fips, qcew_industry_code ORDER BY period_id ASC NULLS FIRST, qtrly_estabs ASC NULLS FIRST, avg_monthly_employment ASC NULLS FIRST, total_qtrly_wages ASC NULLS FIRST, avg_wkly_wage ASC NULLS FIRST, oty_qtrly_estabs_pct_chg ASC NULLS FIRST, oty_total_qtrly_wages_pct_chg ASC NULLS FIRST)) gf
          WINDOW w AS (PARTITION BY state_fips, county_fips, qcew_industry_code ORDER BY period_id ASC NULLS FIRST, qtrly_estabs ASC NULLS FIRST, avg_monthly_employment ASC NULLS FIRST, total_qtrly_wages ASC NULLS FIRST, avg_wkly_wage ASC NULLS FIRST, oty_qtrly_estabs_pct_chg ASC NULLS FIRST, oty_total_qtrly_wages_pct_chg ASC NULLS FIRST)
        ) a
        WINDOW p AS (PARTITION BY period_id, qcew_industry_code)
      ) b
    ) c
  ) d
) e
