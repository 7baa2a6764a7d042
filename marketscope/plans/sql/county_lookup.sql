-- County lookup: exact keys (greatest code on collisions) and unambiguous base keys.
WITH g AS (
  SELECT
    substr(c, 1, 2) AS state_fips, c AS county_fips, regexp_replace(trim(regexp_replace(regexp_replace(upper(coalesce(name, '')), '[^A-Z0-9\s]', ' ', 'g'), '\s+', ' ', 'g')), '[^A-Z0-9]', '', 'g') AS exact_key, regexp_replace(regexp_replace(trim(regexp_replace(regexp_replace(upper(coalesce(name, '')), '[^A-Z0-9\s]', ' ', 'g'), '\s+', ' ', 'g')), '\b(CITY\sOF|COUNTY|PARISH|BOROUGH|CENSUS\sAREA|MUNICIPIO|MUNICIPALITY)\b', ' ', 'g'), '[^A-Z0-9]', '', 'g') AS base_key
  FROM (SELECT CASE WHEN length(trim(geoid)) >= 5 THEN trim(geoid) ELSE lpad(trim(geoid), 5, '0') END AS c, name FROM county_gazetteer) s
)
SELECT 'exact' AS key_kind, state_fips, exact_key AS name_key, max(county_fips) AS county_fips
FROM g WHERE exact_key <> '' GROUP BY state_fips, exact_key
UNION ALL
SELECT 'base' AS key_kind, state_fips, base_key AS name_key, max(county_fips) AS county_fips
FROM g WHERE base_key <> '' GROUP BY state_fips, base_key HAVING min(county_fips) = max(county_fips)
