-- reads: growth_features
SELECT *, CAST(least(CASE WHEN q_11 > 0 THEN q_11 END, CASE WHEN q_21 > 0 THEN q_21 END, CASE WHEN q_22 > 0 THEN q_22 END, CASE WHEN q_23 > 0 THEN q_23 END, CASE WHEN q_31_33 > 0 THEN q_31_33 END, CASE WHEN q_42 > 0 THEN q_42 END, CASE WHEN q_44_45 > 0 THEN q_44_45 END, CASE WHEN q_48_49 > 0 THEN q_48_49 END, CASE WHEN q_51 > 0 THEN q_51 END, CASE WHEN q_52 > 0 THEN q_52 END, CASE WHEN q_53 > 0 THEN q_53 END, CASE WHEN q_54 > 0 THEN q_54 END, CASE WHEN q_55 > 0 THEN q_55 END, CASE WHEN q_56 > 0 THEN q_56 END, CASE WHEN q_61 > 0 THEN q_61 END, CASE WHEN q_62 > 0 THEN q_62 END, CASE WHEN q_71 > 0 THEN q_71 END, CASE WHEN q_72 > 0 THEN q_72 END, CASE WHEN q_81 > 0 THEN q_81 END) AS BIGINT) AS min_quarters FROM (
SELECT state_fips, county_fips,
  count(DISTINCT period_id) FILTER (WHERE qcew_industry_code = '11') AS q_11,
  count(DISTINCT period_id) FILTER (WHERE qcew_industry_code = '21') AS q_21,
  count(DISTINCT period_id) FILTER (WHERE qcew_industry_code = '22') AS q_22,
  count(DISTINCT period_id) FILTER (WHERE qcew_industry_code = '23') AS q_23,
  count(DISTINCT period_id) FILTER (WHERE qcew_industry_code = '31_33') AS q_31_33,
  count(DISTINCT period_id) FILTER (WHERE qcew_industry_code = '42') AS q_42,
  count(DISTINCT period_id) FILTER (WHERE qcew_industry_code = '44_45') AS q_44_45,
  count(DISTINCT period_id) FILTER (WHERE qcew_industry_code = '48_49') AS q_48_49,
  count(DISTINCT period_id) FILTER (WHERE qcew_industry_code = '51') AS q_51,
  count(DISTINCT period_id) FILTER (WHERE qcew_industry_code = '52') AS q_52,
  count(DISTINCT period_id) FILTER (WHERE qcew_industry_code = '53') AS q_53,
  count(DISTINCT period_id) FILTER (WHERE qcew_industry_code = '54') AS q_54,
  count(DISTINCT period_id) FILTER (WHERE qcew_industry_code = '55') AS q_55,
  count(DISTINCT period_id) FILTER (WHERE qcew_industry_code = '56') AS q_56,
  count(DISTINCT period_id) FILTER (WHERE qcew_industry_code = '61') AS q_61,
  count(DISTINCT period_id) FILTER (WHERE qcew_industry_code = '62') AS q_62,
  count(DISTINCT period_id) FILTER (WHERE qcew_industry_code = '71') AS q_71,
  count(DISTINCT period_id) FILTER (WHERE qcew_industry_code = '72') AS q_72,
  count(DISTINCT period_id) FILTER (WHERE qcew_industry_code = '81') AS q_81
FROM growth_features GROUP BY state_fips, county_fips) t
