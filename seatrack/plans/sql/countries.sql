WITH countries AS (
  SELECT CAST(digit AS BIGINT) AS id, allocated_to AS country, CAST(NULL AS VARCHAR) AS country_short
  FROM (SELECT *, row_number() OVER (PARTITION BY digit ORDER BY row_no) AS r FROM country_sheet)
  WHERE r = 1
)
SELECT * FROM countries
