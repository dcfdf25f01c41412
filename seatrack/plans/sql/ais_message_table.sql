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
)
SELECT * FROM messages
