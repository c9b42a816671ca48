"""Reference SQL (DuckDB dialect) for jobs whose result can be stated directly over the raw tables.

Each constant reads the raw tables registered as views under their own names
and returns what the job of the same name returns.  The test suite runs both
and compares them; nothing in the library executes this SQL.
"""

FILE_NAME = "regexp_extract(path, '[^/]*$')"

FILE_MANIFEST = f"""
SELECT DISTINCT file_id, path, {FILE_NAME} AS name,
       regexp_extract({FILE_NAME}, '[^.]*$') AS extension, dataset, modified_at AS file_date
FROM survey_files
WHERE {FILE_NAME} LIKE '%.csv'
"""

SELECT_INPUTS = f"""
SELECT DISTINCT f.file_id, f.path, f.dataset, o.sink
FROM survey_files f JOIN dataset_options o ON f.dataset = o.dataset
WHERE NOT coalesce(list_bool_or(list_transform(o.exclude, lambda x: contains({FILE_NAME}, x))), false)
  AND (o.sink NOT IN ('points', 'layers') OR lower({FILE_NAME}) LIKE '%.csv')
"""

LIDAR_CATALOG = f"""
WITH f AS (
  SELECT DISTINCT file_id, {FILE_NAME} AS name FROM survey_files WHERE dataset = 'lidar'
), p AS (
  SELECT file_id,
         regexp_extract(name, '^ALS_([^_]+)_([^_]+)_(.+)_([^_]+)_3m\\.tif$', 2) AS token,
         regexp_extract(name, '^ALS_([^_]+)_([^_]+)_(.+)_([^_]+)_3m\\.tif$', 3) AS type
  FROM f
)
SELECT file_id, nullif(type, '') AS type,
       CASE WHEN regexp_matches(token, '^[0-9]{{8}}$') THEN try_strptime(token, '%Y%m%d')::DATE END AS date,
       CASE WHEN type IN ('dem', 'depth', 'swe', 'canopy_height') THEN 'meters' ELSE 'unknown' END AS units,
       NOT regexp_matches(token, '^[0-9]{{8}}$') OR try_strptime(token, '%Y%m%d') IS NULL AS error
FROM p
"""

PAIR_RASTERS = f"""
WITH f AS (SELECT DISTINCT file_id, {FILE_NAME} AS name FROM survey_files),
g AS (SELECT file_id, name, string_split(name, '.')[-2] AS product FROM f WHERE name LIKE '%.grd'),
a AS (SELECT file_id AS annotation_id, name[1:length(name) - 4] AS stem FROM f WHERE name LIKE '%.ann')
SELECT g.file_id, arg_max(a.annotation_id, length(a.stem)) AS annotation_id, any_value(g.product) AS product
FROM g LEFT JOIN a ON starts_with(g.name, a.stem)
GROUP BY g.file_id
"""

STATION_SERIES = """
WITH log AS (
  SELECT * REPLACE (upper(trim(station)) AS station) FROM station_log
), known AS (
  SELECT l.* FROM log l WHERE l.station IN (SELECT station FROM met_stations)
), best AS (
  SELECT * FROM known
  QUALIFY row_number() OVER (
    PARTITION BY station, logged_at
    ORDER BY record DESC,
      (rh_10ft IS NOT NULL)::INT + (bp_kpa_avg IS NOT NULL)::INT + (airtc_10ft_avg IS NOT NULL)::INT
      + (wsms_10ft_avg IS NOT NULL)::INT + (winddir_10ft_d1_wvt IS NOT NULL)::INT + (sup_avg IS NOT NULL)::INT
      + (sdn_avg IS NOT NULL)::INT + (lupco_avg IS NOT NULL)::INT + (ldnco_avg IS NOT NULL)::INT
      + (sm_20cm_avg IS NOT NULL)::INT + (tc_20cm_avg IS NOT NULL)::INT + (panel_temp_avg IS NOT NULL)::INT DESC,
      rh_10ft DESC NULLS LAST, bp_kpa_avg DESC NULLS LAST, airtc_10ft_avg DESC NULLS LAST,
      wsms_10ft_avg DESC NULLS LAST, winddir_10ft_d1_wvt DESC NULLS LAST, sup_avg DESC NULLS LAST,
      sdn_avg DESC NULLS LAST, lupco_avg DESC NULLS LAST, ldnco_avg DESC NULLS LAST,
      sm_20cm_avg DESC NULLS LAST, tc_20cm_avg DESC NULLS LAST, panel_temp_avg DESC NULLS LAST) = 1
), long AS (
  SELECT * FROM best UNPIVOT INCLUDE NULLS (value FOR col IN (
    rh_10ft, bp_kpa_avg, airtc_10ft_avg, wsms_10ft_avg, winddir_10ft_d1_wvt, sup_avg, sdn_avg,
    lupco_avg, ldnco_avg, sm_20cm_avg, tc_20cm_avg, panel_temp_avg))
)
SELECT l.station,
       strptime(l.logged_at, '%Y-%m-%d %H:%M:%S') + INTERVAL 7 HOUR AS datetime,
       a.code AS type,
       CASE WHEN isnan(l.value) OR l.value = -9999 THEN NULL ELSE l.value END AS value,
       a.units, m.latitude, m.longitude, m.elevation, m.campaign
FROM long l
JOIN (SELECT DISTINCT alias, code, units FROM column_aliases WHERE scope = 'station' AND NOT ignore) a
  ON a.alias = l.col
JOIN met_stations m ON m.station = l.station
"""

LOAD_STATION_SERIES = STATION_SERIES

STATION_DAILY_MEANS = f"""
WITH s AS ({STATION_SERIES})
SELECT station, CAST(datetime - INTERVAL 7 HOUR AS DATE) AS day, type,
       count(value) AS n, avg(value) AS mean
FROM s GROUP BY ALL
"""

QUERIES = {
    "file_manifest": FILE_MANIFEST,
    "select_inputs": SELECT_INPUTS,
    "lidar_catalog": LIDAR_CATALOG,
    "pair_rasters": PAIR_RASTERS,
    "load_station_series": LOAD_STATION_SERIES,
    "station_daily_means": STATION_DAILY_MEANS,
}
