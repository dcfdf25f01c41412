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
stored_dict AS (SELECT dictionary, id, name FROM prior_dictionaries),
name_batches AS (
  SELECT DISTINCT 'ship_type' AS dictionary, ship_type AS name, file_name, chunk FROM cleaned WHERE ship_type IS NOT NULL
  UNION SELECT DISTINCT 'mobile_type', mobile_type, file_name, chunk FROM cleaned WHERE mobile_type IS NOT NULL
  UNION SELECT DISTINCT 'nav_status', nav_status, file_name, chunk FROM cleaned WHERE nav_status IS NOT NULL
),
first_batch AS (
  SELECT dictionary, name, file_name, chunk FROM (
    SELECT *, row_number() OVER (PARTITION BY dictionary, name ORDER BY file_name, chunk) AS r FROM name_batches)
  WHERE r = 1
),
additions AS (
  SELECT f.* FROM first_batch f
  WHERE NOT EXISTS (SELECT 1 FROM stored_dict s WHERE s.dictionary = f.dictionary AND s.name = f.name)
),
new_dict AS (
  SELECT a.dictionary,
         CAST(coalesce((SELECT max(id) FROM stored_dict s WHERE s.dictionary = a.dictionary), 0)
              + row_number() OVER (PARTITION BY a.dictionary ORDER BY a.file_name, a.chunk, a.name) AS BIGINT) AS id,
         a.name, a.file_name, a.chunk
  FROM additions a
),
dicts AS (
  SELECT dictionary, id, name FROM stored_dict
  UNION ALL SELECT dictionary, id, name FROM new_dict
),
countries AS (
  SELECT CAST(digit AS BIGINT) AS id, allocated_to AS country, CAST(NULL AS VARCHAR) AS country_short
  FROM (SELECT *, row_number() OVER (PARTITION BY digit ORDER BY row_no) AS r FROM country_sheet)
  WHERE r = 1
),
raw_profiles AS (
  SELECT file_name, chunk, mmsi,
    arg_min(name, line_no) FILTER (WHERE name IS NOT NULL) AS name,
    arg_min(ship_type, line_no) FILTER (WHERE ship_type IS NOT NULL) AS ship_type,
    arg_min(imo, line_no) FILTER (WHERE imo IS NOT NULL) AS imo,
    arg_min(call_sign, line_no) FILTER (WHERE call_sign IS NOT NULL) AS call_sign,
    arg_min(width, line_no) FILTER (WHERE width IS NOT NULL) AS width,
    arg_min(length, line_no) FILTER (WHERE length IS NOT NULL) AS length,
    arg_min(position_fixing_device, line_no) FILTER (WHERE position_fixing_device IS NOT NULL) AS position_fixing_device,
    arg_min(to_bow, line_no) FILTER (WHERE to_bow IS NOT NULL) AS to_bow,
    arg_min(to_stern, line_no) FILTER (WHERE to_stern IS NOT NULL) AS to_stern,
    arg_min(to_port, line_no) FILTER (WHERE to_port IS NOT NULL) AS to_port,
    arg_min(to_starboard, line_no) FILTER (WHERE to_starboard IS NOT NULL) AS to_starboard
  FROM cleaned
  GROUP BY file_name, chunk, mmsi
),
profiles AS (
  SELECT r.file_name, r.chunk, r.mmsi, r.name, r.ship_type, st.id AS ship_type_id,
    CASE WHEN r.imo = 'Unknown' THEN NULL ELSE r.imo END AS imo, r.call_sign, CAST(trunc(r.width) AS INTEGER) AS width, CAST(trunc(r.length) AS INTEGER) AS length,
    r.position_fixing_device, CAST(trunc(r.to_bow) AS INTEGER) AS to_bow, CAST(trunc(r.to_stern) AS INTEGER) AS to_stern, CAST(trunc(r.to_port) AS INTEGER) AS to_port,
    CAST(trunc(r.to_starboard) AS INTEGER) AS to_starboard,
    CASE WHEN EXISTS (SELECT 1 FROM country_sheet c
                      WHERE c.digit = CAST(substr(CAST(abs(r.mmsi) AS VARCHAR), 1, 3) AS BIGINT))
         THEN CAST(substr(CAST(abs(r.mmsi) AS VARCHAR), 1, 3) AS BIGINT) END AS country_id
  FROM raw_profiles r
  LEFT JOIN (SELECT id, name FROM dicts WHERE dictionary = 'ship_type' AND name IS NOT NULL) st
    ON st.name = r.ship_type
),
new_vessels AS (
  SELECT mmsi, name, ship_type_id, imo, call_sign, width, length, position_fixing_device, to_bow, to_stern, to_port, to_starboard, country_id FROM (
    SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY file_name, chunk) AS r FROM profiles)
  WHERE r = 1 AND mmsi NOT IN (SELECT mmsi FROM prior_vessels)
),
vessels AS (
  SELECT mmsi, name, ship_type_id, imo, call_sign, width, length, position_fixing_device, to_bow, to_stern, to_port, to_starboard, country_id FROM prior_vessels
  UNION ALL SELECT mmsi, name, ship_type_id, imo, call_sign, width, length, position_fixing_device, to_bow, to_stern, to_port, to_starboard, country_id FROM new_vessels
),
batch_messages AS (
  SELECT DISTINCT file_name, chunk, destination, mobile_type, nav_status, data_source_type, "timestamp",
    rot, sog, cog, CAST(trunc(heading) AS INTEGER) AS heading, draught, cargo_type, eta, mmsi AS vessel_mmsi
  FROM timed
),
messages AS (
  SELECT m.destination, mt.id AS mobile_type_id, ns.id AS nav_status_id, m.data_source_type, m."timestamp",
    m.rot, m.sog, m.cog, m.heading, m.draught, m.cargo_type, m.eta, m.vessel_mmsi
  FROM batch_messages m
  LEFT JOIN (SELECT id, name FROM dicts WHERE dictionary = 'mobile_type' AND name IS NOT NULL) mt ON mt.name = m.mobile_type
  LEFT JOIN (SELECT id, name FROM dicts WHERE dictionary = 'nav_status' AND name IS NOT NULL) ns ON ns.name = m.nav_status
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
),
mid AS (
  SELECT id, country FROM prior_countries
  UNION ALL SELECT id, country FROM countries WHERE id NOT IN (SELECT id FROM prior_countries)
)
SELECT 'ship_type' AS table_name, count(*) AS row_count FROM dicts WHERE dictionary = 'ship_type'
UNION ALL SELECT 'mobile_type', count(*) FROM dicts WHERE dictionary = 'mobile_type'
UNION ALL SELECT 'nav_status', count(*) FROM dicts WHERE dictionary = 'nav_status'
UNION ALL SELECT 'mid', count(*) FROM mid
UNION ALL SELECT 'vessel', count(*) FROM vessels
UNION ALL SELECT 'ais_message', count(*) FROM messages
UNION ALL SELECT 'vessel_trajectory', count(*) FROM lines
