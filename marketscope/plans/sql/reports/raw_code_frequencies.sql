-- reads: raw_panel
SELECT column_name, value, row_count FROM (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, value ASC NULLS FIRST) AS pos FROM (
    SELECT 'own_code' AS column_name, own_code AS value, count(*) AS row_count FROM raw_panel GROUP BY 2
    UNION ALL SELECT 'industry_code', industry_code, count(*) FROM raw_panel GROUP BY 2
    UNION ALL SELECT 'agglvl_code', agglvl_code, count(*) FROM raw_panel GROUP BY 2
    UNION ALL SELECT 'size_code', size_code, count(*) FROM raw_panel GROUP BY 2
    UNION ALL SELECT 'disclosure_code', disclosure_code, count(*) FROM raw_panel GROUP BY 2
  ) f
) r WHERE pos <= 30
