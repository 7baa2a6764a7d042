-- Texts that say something but can't be read as the number or date that their column should hold.
WITH panel AS (
  SELECT column_name, raw_text, trim(raw_text) AS t,
    starts_with(column_name, 'lq_') OR ends_with(column_name, '_pct_chg') AS fractional
  FROM (UNPIVOT panel_slices ON COLUMNS(* EXCLUDE (
    source_file_name, source_url, loaded_at, area_fips, own_code, industry_code, agglvl_code, size_code,
    disclosure_code, lq_disclosure_code, oty_disclosure_code)) INTO NAME column_name VALUE raw_text)
), loans AS (
  SELECT column_name, raw_text, trim(raw_text) AS t
  FROM (UNPIVOT loan_extract ON grossapproval, initialapprovalamount, currentapprovalamount, approvaldate, approvalfiscalyear, jobssupported
        INTO NAME column_name VALUE raw_text)
), unreadable AS (
  SELECT 'panel_slices' AS table_name, column_name, raw_text FROM panel
  WHERE t NOT IN ('', 'NULL', 'null', 'NaN', 'nan')
    AND CASE WHEN fractional THEN TRY_CAST(t AS DOUBLE) IS NULL ELSE NOT regexp_full_match(t, '[+-]?[0-9]+') OR TRY_CAST(t AS BIGINT) IS NULL END
  UNION ALL
  SELECT 'loan_extract', column_name, raw_text FROM loans
  WHERE t <> '' AND CASE
    WHEN column_name = 'approvaldate' THEN coalesce(try_strptime(t, '%m/%d/%Y'), try_strptime(t, '%Y-%m-%d')) IS NULL
    WHEN column_name IN ('approvalfiscalyear', 'jobssupported') THEN TRY_CAST(trim(replace(t, ',', '')) AS BIGINT) IS NULL
    ELSE TRY_CAST(regexp_replace(trim(replace(replace(t, '$', ''), ',', '')), '^\((.*)\)$', '-\1') AS DECIMAL(18,2)) IS NULL END
)
SELECT table_name, column_name, raw_text, count(*) AS row_count FROM unreadable GROUP BY ALL
