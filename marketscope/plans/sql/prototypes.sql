-- Prototype scores: winsorized average peer ranks blended three ways, with a size confidence label.
SELECT *,
  0.5 * r_estabs_yoy + 0.25 * r_employment_yoy + 0.25 * r_wages_yoy AS proto_yoy,
  0.35 * r_estabs_yoy + 0.2 * r_employment_yoy + 0.2 * r_wages_yoy + 0.15 * r_estabs_qoq + 0.1 * r_employment_qoq AS proto_qoq_yoy,
  0.4 * r_estabs_yoy + 0.25 * r_estabs_qoq_diff + 0.2 * r_employment_yoy + 0.15 * r_wages_yoy AS proto_expected,
  CASE WHEN qtrly_estabs >= 25 THEN 'high' WHEN qtrly_estabs >= 10 THEN 'medium' WHEN qtrly_estabs >= 5 THEN 'low' ELSE 'very_low' END AS score_confidence
FROM (
  SELECT *, CASE WHEN v_estabs_yoy IS NOT NULL THEN 100.0 * (CAST(rank() OVER (PARTITION BY period_id, qcew_industry_code ORDER BY v_estabs_yoy ASC NULLS LAST) AS DOUBLE) + (CAST(count(*) OVER (PARTITION BY period_id, qcew_industry_code, v_estabs_yoy) AS DOUBLE) - 1.0) / 2.0) / CAST(count(v_estabs_yoy) OVER (PARTITION BY period_id, qcew_industry_code) AS DOUBLE) END AS r_estabs_yoy, CASE WHEN v_employment_yoy IS NOT NULL THEN 100.0 * (CAST(rank() OVER (PARTITION BY period_id, qcew_industry_code ORDER BY v_employment_yoy ASC NULLS LAST) AS DOUBLE) + (CAST(count(*) OVER (PARTITION BY period_id, qcew_industry_code, v_employment_yoy) AS DOUBLE) - 1.0) / 2.0) / CAST(count(v_employment_yoy) OVER (PARTITION BY period_id, qcew_industry_code) AS DOUBLE) END AS r_employment_yoy, CASE WHEN v_wages_yoy IS NOT NULL THEN 100.0 * (CAST(rank() OVER (PARTITION BY period_id, qcew_industry_code ORDER BY v_wages_yoy ASC NULLS LAST) AS DOUBLE) + (CAST(count(*) OVER (PARTITION BY period_id, qcew_industry_code, v_wages_yoy) AS DOUBLE) - 1.0) / 2.0) / CAST(count(v_wages_yoy) OVER (PARTITION BY period_id, qcew_industry_code) AS DOUBLE) END AS r_wages_yoy, CASE WHEN v_estabs_qoq IS NOT NULL THEN 100.0 * (CAST(rank() OVER (PARTITION BY period_id, qcew_industry_code ORDER BY v_estabs_qoq ASC NULLS LAST) AS DOUBLE) + (CAST(count(*) OVER (PARTITION BY period_id, qcew_industry_code, v_estabs_qoq) AS DOUBLE) - 1.0) / 2.0) / CAST(count(v_estabs_qoq) OVER (PARTITION BY period_id, qcew_industry_code) AS DOUBLE) END AS r_estabs_qoq, CASE WHEN v_employment_qoq IS NOT NULL THEN 100.0 * (CAST(rank() OVER (PARTITION BY period_id, qcew_industry_code ORDER BY v_employment_qoq ASC NULLS LAST) AS DOUBLE) + (CAST(count(*) OVER (PARTITION BY period_id, qcew_industry_code, v_employment_qoq) AS DOUBLE) - 1.0) / 2.0) / CAST(count(v_employment_qoq) OVER (PARTITION BY period_id, qcew_industry_code) AS DOUBLE) END AS r_employment_qoq, CASE WHEN v_estabs_qoq_diff IS NOT NULL THEN 100.0 * (CAST(rank() OVER (PARTITION BY period_id, qcew_industry_code ORDER BY v_estabs_qoq_diff ASC NULLS LAST) AS DOUBLE) + (CAST(count(*) OVER (PARTITION BY period_id, qcew_industry_code, v_estabs_qoq_diff) AS DOUBLE) - 1.0) / 2.0) / CAST(count(v_estabs_qoq_diff) OVER (PARTITION BY period_id, qcew_industry_code) AS DOUBLE) END AS r_estabs_qoq_diff, CASE WHEN v_avg_wkly_wage_yoy IS NOT NULL THEN 100.0 * (CAST(rank() OVER (PARTITION BY period_id, qcew_industry_code ORDER BY v_avg_wkly_wage_yoy ASC NULLS LAST) AS DOUBLE) + (CAST(count(*) OVER (PARTITION BY period_id, qcew_industry_code, v_avg_wkly_wage_yoy) AS DOUBLE) - 1.0) / 2.0) / CAST(count(v_avg_wkly_wage_yoy) OVER (PARTITION BY period_id, qcew_industry_code) AS DOUBLE) END AS r_avg_wkly_wage_yoy FROM (
    SELECT *, CASE WHEN estabs_yoy IS NOT NULL THEN least(greatest(estabs_yoy, q_estabs_yoy[1]), q_estabs_yoy[2]) END AS v_estabs_yoy, CASE WHEN employment_yoy IS NOT NULL THEN least(greatest(employment_yoy, q_employment_yoy[1]), q_employment_yoy[2]) END AS v_employment_yoy, CASE WHEN wages_yoy IS NOT NULL THEN least(greatest(wages_yoy, q_wages_yoy[1]), q_wages_yoy[2]) END AS v_wages_yoy, CASE WHEN estabs_qoq IS NOT NULL THEN least(greatest(estabs_qoq, q_estabs_qoq[1]), q_estabs_qoq[2]) END AS v_estabs_qoq, CASE WHEN employment_qoq IS NOT NULL THEN least(greatest(employment_qoq, q_employment_qoq[1]), q_employment_qoq[2]) END AS v_employment_qoq, CASE WHEN estabs_qoq_diff IS NOT NULL THEN least(greatest(estabs_qoq_diff, q_estabs_qoq_diff[1]), q_estabs_qoq_diff[2]) END AS v_estabs_qoq_diff, CASE WHEN avg_wkly_wage_yoy IS NOT NULL THEN least(greatest(avg_wkly_wage_yoy, q_avg_wkly_wage_yoy[1]), q_avg_wkly_wage_yoy[2]) END AS v_avg_wkly_wage_yoy FROM (
      SELECT *, quantile_cont(estabs_yoy, [0.01, 0.99]) OVER (PARTITION BY period_id, qcew_industry_code) AS q_estabs_yoy, quantile_cont(employment_yoy, [0.01, 0.99]) OVER (PARTITION BY period_id, qcew_industry_code) AS q_employment_yoy, quantile_cont(wages_yoy, [0.01, 0.99]) OVER (PARTITION BY period_id, qcew_industry_code) AS q_wages_yoy, quantile_cont(estabs_qoq, [0.01, 0.99]) OVER (PARTITION BY period_id, qcew_industry_code) AS q_estabs_qoq, quantile_cont(employment_qoq, [0.01, 0.99]) OVER (PARTITION BY period_id, qcew_industry_code) AS q_employment_qoq, quantile_cont(estabs_qoq_diff, [0.01, 0.99]) OVER (PARTITION BY period_id, qcew_industry_code) AS q_estabs_qoq_diff, quantile_cont(avg_wkly_wage_yoy, [0.01, 0.99]) OVER (PARTITION BY period_id, qcew_industry_code) AS q_avg_wkly_wage_yoy FROM exploratory
    ) a
  ) b
) c
