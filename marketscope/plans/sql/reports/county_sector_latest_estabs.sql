-- reads: growth_features
SELECT *, CAST(est_11 + est_21 + est_22 + est_23 + est_31_33 + est_42 + est_44_45 + est_48_49 + est_51 + est_52 + est_53 + est_54 + est_55 + est_56 + est_61 + est_62 + est_71 + est_72 + est_81 AS BIGINT) AS total FROM (
SELECT state_fips, county_fips,
  CAST(coalesce(sum(qtrly_estabs) FILTER (WHERE qcew_industry_code = '11'), 0) AS BIGINT) AS est_11,
  CAST(coalesce(sum(qtrly_estabs) FILTER (WHERE qcew_industry_code = '21'), 0) AS BIGINT) AS est_21,
  CAST(coalesce(sum(qtrly_estabs) FILTER (WHERE qcew_industry_code = '22'), 0) AS BIGINT) AS est_22,
  CAST(coalesce(sum(qtrly_estabs) FILTER (WHERE qcew_industry_code = '23'), 0) AS BIGINT) AS est_23,
  CAST(coalesce(sum(qtrly_estabs) FILTER (WHERE qcew_industry_code = '31_33'), 0) AS BIGINT) AS est_31_33,
  CAST(coalesce(sum(qtrly_estabs) FILTER (WHERE qcew_industry_code = '42'), 0) AS BIGINT) AS est_42,
  CAST(coalesce(sum(qtrly_estabs) FILTER (WHERE qcew_industry_code = '44_45'), 0) AS BIGINT) AS est_44_45,
  CAST(coalesce(sum(qtrly_estabs) FILTER (WHERE qcew_industry_code = '48_49'), 0) AS BIGINT) AS est_48_49,
  CAST(coalesce(sum(qtrly_estabs) FILTER (WHERE qcew_industry_code = '51'), 0) AS BIGINT) AS est_51,
  CAST(coalesce(sum(qtrly_estabs) FILTER (WHERE qcew_industry_code = '52'), 0) AS BIGINT) AS est_52,
  CAST(coalesce(sum(qtrly_estabs) FILTER (WHERE qcew_industry_code = '53'), 0) AS BIGINT) AS est_53,
  CAST(coalesce(sum(qtrly_estabs) FILTER (WHERE qcew_industry_code = '54'), 0) AS BIGINT) AS est_54,
  CAST(coalesce(sum(qtrly_estabs) FILTER (WHERE qcew_industry_code = '55'), 0) AS BIGINT) AS est_55,
  CAST(coalesce(sum(qtrly_estabs) FILTER (WHERE qcew_industry_code = '56'), 0) AS BIGINT) AS est_56,
  CAST(coalesce(sum(qtrly_estabs) FILTER (WHERE qcew_industry_code = '61'), 0) AS BIGINT) AS est_61,
  CAST(coalesce(sum(qtrly_estabs) FILTER (WHERE qcew_industry_code = '62'), 0) AS BIGINT) AS est_62,
  CAST(coalesce(sum(qtrly_estabs) FILTER (WHERE qcew_industry_code = '71'), 0) AS BIGINT) AS est_71,
  CAST(coalesce(sum(qtrly_estabs) FILTER (WHERE qcew_industry_code = '72'), 0) AS BIGINT) AS est_72,
  CAST(coalesce(sum(qtrly_estabs) FILTER (WHERE qcew_industry_code = '81'), 0) AS BIGINT) AS est_81
FROM growth_features WHERE period_id = (SELECT max(period_id) FROM growth_features)
GROUP BY state_fips, county_fips) t
