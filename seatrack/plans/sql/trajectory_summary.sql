WITH normalised AS (
  SELECT
    file_name,
    line_no,
    CASE WHEN ts_text IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ts_text END AS ts_text,
    CASE WHEN mobile_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE mobile_type END AS mobile_type,
    mmsi,
    CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
    CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
    CASE WHEN nav_status IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE nav_status END AS nav_status,
    CASE WHEN isnan(rot) THEN NULL ELSE rot END AS rot,
    CASE WHEN isnan(sog) THEN NULL ELSE sog END AS sog,
    CASE WHEN isnan(cog) THEN NULL ELSE cog END AS cog,
    CASE WHEN isnan(heading) THEN NULL ELSE heading END AS heading,
    CASE WHEN imo IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE imo END AS imo,
    CASE WHEN call_sign IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE call_sign END AS call_sign,
    CASE WHEN name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE name END AS name,
    CASE WHEN ship_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ship_type END AS ship_type,
    CASE WHEN cargo_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE cargo_type END AS cargo_type,
    CASE WHEN isnan(width) THEN NULL ELSE width END AS width,
    CASE WHEN isnan(length) THEN NULL ELSE length END AS length,
    CASE WHEN position_fixing_device IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE position_fixing_device END AS position_fixing_device,
    CASE WHEN isnan(draught) THEN NULL ELSE draught END AS draught,
    CASE WHEN destination IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE destination END AS destination,
    CASE WHEN eta_text IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE eta_text END AS eta_text,
    CASE WHEN data_source_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE data_source_type END AS data_source_type,
    CASE WHEN isnan(to_bow) THEN NULL ELSE to_bow END AS to_bow,
    CASE WHEN isnan(to_stern) THEN NULL ELSE to_stern END AS to_stern,
    CASE WHEN isnan(to_port) THEN NULL ELSE to_port END AS to_port,
    CASE WHEN isnan(to_starboard) THEN NULL ELSE to_starboard END AS to_starboard
  FROM ais_reports
),
cleaned AS (
  SELECT file_name, chunk, min(line_no) AS line_no, ts_text, mobile_type, mmsi, latitude, longitude, nav_status, rot, sog, cog, heading, imo, call_sign, name, ship_type, cargo_type, width, length, position_fixing_device, draught, destination, eta_text, data_source_type, to_bow, to_stern, to_port, to_starboard
  FROM (SELECT *, CAST(floor((line_no - 1) / 1000000) AS INTEGER) AS chunk
        FROM normalised WHERE latitude <= 90)
  GROUP BY ALL
),
timed AS (
  SELECT *,
    strptime(ts_text, '%d/%m/%Y %H:%M:%S') AS "timestamp",
    CASE WHEN eta_text IS NOT NULL THEN strptime(eta_text, '%d/%m/%Y %H:%M:%S') END AS eta
  FROM cleaned
),
segments AS (
  SELECT file_name, chunk, mmsi, 4326 AS srid,
    list({'x': longitude, 'y': latitude, 'm': epoch("timestamp")} ORDER BY epoch("timestamp"), line_no) AS segment
  FROM timed WHERE longitude IS NOT NULL
  GROUP BY file_name, chunk, mmsi
),
ends AS (
  SELECT mmsi, 0 AS seq, NULL AS file_name, NULL AS chunk, NULL AS first_x, NULL AS first_y,
         trajectory[-1].x AS last_x, trajectory[-1].y AS last_y
  FROM prior_tracks WHERE len(trajectory) > 0
  UNION ALL
  SELECT mmsi, 1, file_name, chunk, segment[1].x, segment[1].y, segment[-1].x, segment[-1].y FROM segments
),
flags AS (
  SELECT mmsi, file_name, chunk,
    coalesce(lag(last_x) OVER w = first_x AND lag(last_y) OVER w = first_y, false) AS drop_first, seq
  FROM ends
  WINDOW w AS (PARTITION BY mmsi ORDER BY seq, file_name, chunk)
),
pieces AS (
  SELECT mmsi, 0 AS seq, CAST(NULL AS VARCHAR) AS file_name, CAST(NULL AS INTEGER) AS chunk, trajectory AS piece
  FROM prior_tracks
  UNION ALL
  SELECT s.mmsi, 1, s.file_name, s.chunk,
    CASE WHEN f.drop_first THEN s.segment[2:] ELSE s.segment END
  FROM segments s JOIN flags f ON f.seq = 1 AND f.mmsi = s.mmsi AND f.file_name = s.file_name AND f.chunk = s.chunk
),
lines AS (
  SELECT mmsi, 4326 AS srid, flatten(list(piece ORDER BY seq, file_name NULLS FIRST, chunk NULLS FIRST)) AS trajectory
  FROM pieces GROUP BY mmsi
)
SELECT mmsi, CAST(len(trajectory) AS BIGINT) AS vertex_count,
  CASE WHEN len(trajectory) > 0 THEN make_timestamp(CAST(trajectory[1].m * 1000000 AS BIGINT)) END AS first_time,
  CASE WHEN len(trajectory) > 0 THEN make_timestamp(CAST(trajectory[-1].m * 1000000 AS BIGINT)) END AS last_time
FROM lines
