SELECT file_name, line_no, latitude,
  CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude
FROM ais_reports
WHERE latitude <= 90
