"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Written independently of the Spark code, from the flat definitions of each
result, over the landed tables registered as views under their own names.
The test suite runs each statement in DuckDB and compares it with the
Spark job at the same scale.  JSON is read field by field with explicit
type checks, mirroring permissive parsing: a value of the wrong JSON type
is null and its siblings survive; ``NaN`` tokens are accepted as numbers.
"""

from __future__ import annotations


def _str(x: str) -> str:
    """Text of a JSON value: strings unquoted, other values as their JSON text."""
    return (f"(CASE WHEN json_type({x}) IS NULL OR json_type({x}) = 'NULL' THEN NULL "
            f"WHEN json_type({x}) = 'VARCHAR' THEN {x} ->> '$' ELSE CAST({x} AS VARCHAR) END)")


def _int(x: str, sql_type: str = "INTEGER") -> str:
    return (f"(CASE WHEN json_type({x}) IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(CAST({x} AS VARCHAR) AS {sql_type}) END)")


def _dbl(x: str) -> str:
    return (f"(CASE WHEN json_type({x}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST(CAST({x} AS VARCHAR) AS DOUBLE) "
            f"WHEN CAST({x} AS VARCHAR) = '\"__NaN__\"' THEN CAST('NaN' AS DOUBLE) END)")


def _text(x: str) -> str:
    """Text of a JSON string; null for other JSON values."""
    return f"(CASE WHEN json_type({x}) = 'VARCHAR' THEN {x} ->> '$' END)"


def _flag(x: str) -> str:
    return (f"(CASE WHEN json_type({x}) NOT IN ('BOOLEAN', 'BIGINT', 'UBIGINT') THEN NULL "
            f"WHEN {x} ->> '$' IN ('true', '1') THEN TRUE WHEN {x} ->> '$' IN ('false', '0') THEN FALSE END)")


def _usable(text: str, root: str) -> str:
    """True when ``text`` is valid JSON holding an object under ``root``."""
    return (f"(CASE WHEN json_valid({text}) THEN coalesce(json_type({text}, '$.{root}') = 'OBJECT', FALSE) "
            f"ELSE FALSE END)")


def _j(doc: str, path: str) -> str:
    return f"json_extract({doc}, '{path}')"


# NaN tokens in value position become a marker string so DuckDB's strict JSON accepts them.
_NAN_FIX = r"""regexp_replace(decode(body), '([:\[,]\s*)NaN(\s*[,}\]])', '\1"__NaN__"\2', 'g')"""

NETWORK_CTES = f"""
cat_docs AS (
  SELECT doc_id, fetched_at, TRY_CAST(body AS JSON) AS j FROM network_catalog
  WHERE status = 200 AND json_valid(body) AND json_type(body, '$.networks') = 'ARRAY'
),
cat_flat AS (
  SELECT doc_id, fetched_at, CAST(p AS INTEGER) AS pos, {_j("j", "$.networks[' || p || ']")} AS n
  FROM cat_docs, range(CAST(json_array_length(j, '$.networks') AS BIGINT)) t(p)
),
cat_rows AS (
  SELECT doc_id, fetched_at, pos,
         {_str(_j("n", "$.id"))} AS network_id, {_str(_j("n", "$.name"))} AS network_name,
         {_dbl(_j("n", "$.location.latitude"))} AS latitude,
         {_dbl(_j("n", "$.location.longitude"))} AS longitude,
         {_str(_j("n", "$.location.city"))} AS city, {_str(_j("n", "$.location.country"))} AS country,
         (CASE WHEN json_type(n, '$.company') = 'ARRAY' THEN {_str(_j("n", "$.company[0]"))} END) AS company,
         (CASE WHEN json_type(n, '$.company') = 'ARRAY'
               THEN CAST(json_array_length(n, '$.company') AS INTEGER) END) AS company_count,
         json_type(n, '$.location') = 'OBJECT' AS has_location
  FROM cat_flat
),
latest_doc AS (
  SELECT doc_id FROM cat_docs ORDER BY fetched_at DESC, doc_id DESC LIMIT 1
),
dim_networks AS (
  SELECT network_id, network_name, latitude, longitude, city, country, company FROM (
    SELECT *, row_number() OVER (PARTITION BY network_id ORDER BY pos) AS rn FROM cat_rows
    WHERE doc_id IN (SELECT doc_id FROM latest_doc) AND has_location AND network_id IS NOT NULL
      AND country IN ('US', 'GB', 'CA')) WHERE rn = 1
)"""

_S = "s"
STATION_CTES = f"""
st_msgs AS (
  SELECT seq, enqueued_at, body, decode(body) AS raw, {_NAN_FIX} AS t
  FROM (SELECT seq, any_value(enqueued_at) AS enqueued_at, any_value(body) AS body
        FROM station_feed GROUP BY seq)
),
st_usable AS (
  SELECT seq, enqueued_at, TRY_CAST(t AS JSON) AS j FROM st_msgs
  WHERE {_usable("t", "network")}
),
st_arrays AS (
  SELECT seq, enqueued_at, j,
         CASE WHEN json_type(j, '$.network.stations') = 'ARRAY'
              THEN json_extract(j, '$.network.stations[*]') ELSE [] END AS arr
  FROM st_usable
),
st_exploded AS (
  SELECT seq, enqueued_at, j, CAST(unnest(range(len(arr))) AS INTEGER) AS pos, unnest(arr) AS s
  FROM st_arrays
),
st_flat AS (
  SELECT seq, enqueued_at, pos,
         {_text(_j("j", "$.network.id"))} AS network_id,
         {_text(_j("j", "$.network.location.city"))} AS city,
         {_text(_j("j", "$.network.location.country"))} AS country,
         {_text(_j(_S, "$.id"))} AS station_id, {_text(_j(_S, "$.name"))} AS station_name,
         {_dbl(_j(_S, "$.latitude"))} AS latitude, {_dbl(_j(_S, "$.longitude"))} AS longitude,
         {_int(_j(_S, "$.free_bikes"))} AS free_bikes, {_int(_j(_S, "$.empty_slots"))} AS empty_slots,
         {_text(_j(_S, "$.extra.uid"))} AS uid, {_int(_j(_S, "$.extra.number"))} AS number,
         {_flag(_j(_S, "$.extra.renting"))} AS is_renting,
         {_flag(_j(_S, "$.extra.returning"))} AS is_returning,
         {_int(_j(_S, "$.extra.last_updated"), "BIGINT")} AS last_updated,
         {_text(_j(_S, "$.extra.address"))} AS address, {_int(_j(_S, "$.extra.slots"))} AS slots,
         {_int(_j(_S, "$.extra.normal_bikes"))} AS normal_bikes,
         {_int(_j(_S, "$.extra.ebikes"))} AS ebikes,
         {_flag(_j(_S, "$.extra.has_ebikes"))} AS has_ebikes
  FROM st_exploded
),
st_clean AS (
  SELECT seq, enqueued_at, pos, network_id, city, country, station_id,
         trim(station_name, ' ') AS station_name, latitude, longitude, free_bikes, empty_slots,
         uid, number, is_renting, is_returning, address, slots, normal_bikes, ebikes, has_ebikes,
         CASE WHEN last_updated BETWEEN 0 AND 253402300799 THEN to_timestamp(last_updated) END
           AS last_updated_tz
  FROM st_flat
  WHERE station_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND NOT isnan(latitude) AND NOT isnan(longitude)
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
st_dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, last_updated_tz
                                 ORDER BY enqueued_at, seq, pos) AS rn FROM st_clean) WHERE rn = 1
),
facts AS (
  SELECT station_id, network_id, last_updated_tz AS timestamp_id, free_bikes, empty_slots, ebikes,
         normal_bikes, slots, is_renting, is_returning
  FROM st_dedup
  WHERE last_updated_tz IS NOT NULL AND network_id IN (SELECT network_id FROM dim_networks)
),
dim_stations AS (
  SELECT station_id, network_id, station_name, city, country, latitude, longitude, address, uid,
         has_ebikes, is_renting, is_returning, number, slots, last_updated_tz FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY last_updated_tz DESC NULLS LAST,
                                 enqueued_at DESC, seq DESC, pos DESC) AS rn
    FROM st_dedup WHERE network_id IN (SELECT network_id FROM dim_networks)) WHERE rn = 1
)"""

_W = "j"
WEATHER_CTES = f"""
wt_msgs AS (
  SELECT seq, enqueued_at, decode(body) AS raw, {_NAN_FIX} AS t
  FROM (SELECT seq, any_value(enqueued_at) AS enqueued_at, any_value(body) AS body
        FROM weather_feed GROUP BY seq)
),
wt_flat AS (
  SELECT seq, enqueued_at,
         {_text(_j(_W, "$.location.name"))} AS city, {_text(_j(_W, "$.location.country"))} AS country,
         {_dbl(_j(_W, "$.location.lat"))} AS weather_latitude,
         {_dbl(_j(_W, "$.location.lon"))} AS weather_longitude,
         {_text(_j(_W, "$.location.localtime"))} AS localtime,
         {_text(_j(_W, "$.current.last_updated"))} AS last_updated,
         {_dbl(_j(_W, "$.current.temp_c"))} AS temp_c, {_dbl(_j(_W, "$.current.wind_mph"))} AS wind_mph,
         {_int(_j(_W, "$.current.wind_degree"), "BIGINT")} AS wind_degree,
         {_text(_j(_W, "$.current.wind_dir"))} AS wind_dir,
         {_int(_j(_W, "$.current.humidity"), "BIGINT")} AS humidity,
         {_int(_j(_W, "$.current.cloud"), "BIGINT")} AS cloud,
         {_dbl(_j(_W, "$.current.feelslike_c"))} AS feelslike_c,
         {_dbl(_j(_W, "$.current.heatindex_c"))} AS heatindex_c,
         {_text(_j(_W, "$.current.condition.text"))} AS weather_condition
  FROM (SELECT seq, enqueued_at, TRY_CAST(t AS JSON) AS j FROM wt_msgs
        WHERE {_usable("t", "location")})
),
wt_dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY city, country, weather_latitude, weather_longitude, localtime, last_updated, temp_c,
                   wind_mph, wind_degree, wind_dir, humidity, cloud, feelslike_c, heatindex_c
      ORDER BY enqueued_at, seq) AS rn FROM wt_flat) WHERE rn = 1
),
wt_parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(localtime, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}} \\d{{1,2}}:\\d{{2}}')
         THEN try_strptime(localtime, '%Y-%m-%d %H:%M') END AS localtime_tz,
    CASE WHEN regexp_full_match(last_updated, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}} \\d{{1,2}}:\\d{{2}}')
         THEN try_strptime(last_updated, '%Y-%m-%d %H:%M') END AS last_updated_tz
  FROM wt_dedup
),
fact_weather AS (
  SELECT city, country, weather_latitude, weather_longitude, localtime_tz, last_updated_tz,
         CAST(NULL AS VARCHAR) AS timezone, weather_condition, temp_c, feelslike_c,
         heatindex_c AS heat_index, wind_mph, wind_degree, wind_dir, humidity, cloud FROM (
    SELECT *, row_number() OVER (PARTITION BY country, city, weather_latitude, weather_longitude,
                                 localtime_tz ORDER BY enqueued_at, seq) AS rn
    FROM wt_parsed WHERE country IS NOT NULL AND city IS NOT NULL AND weather_latitude IS NOT NULL
      AND weather_longitude IS NOT NULL AND localtime_tz IS NOT NULL) WHERE rn = 1
)"""

_FACT_COLS = ("station_id, network_id, timestamp_id, free_bikes, empty_slots, ebikes, normal_bikes, "
              "slots, is_renting, is_returning")

STATION_QUERIES = {
    "station_readings_flatten": "SELECT * FROM st_flat",
    "station_readings_clean": "SELECT * FROM st_clean",
    "station_dedup": "SELECT * FROM st_dedup",
    "station_feed_load": f"SELECT {_FACT_COLS} FROM facts",
    "station_feed_stream": f"SELECT {_FACT_COLS} FROM facts",
    "star_tables_jdbc_export": f"SELECT {_FACT_COLS} FROM facts",
    "dim_bike_stations_build": "SELECT * FROM dim_stations",
    "station_dim_merge": "SELECT * FROM dim_stations",
    "coordinate_list_export": "SELECT DISTINCT station_id, latitude, longitude FROM dim_stations",
    "dim_time_build": """
      SELECT DISTINCT timestamp_id, strftime(timestamp_id, '%Y-%m-%d') AS date,
             CAST(year(timestamp_id) AS INTEGER) AS year_, CAST(month(timestamp_id) AS INTEGER) AS month_,
             CAST(day(timestamp_id) AS INTEGER) AS day_, CAST(hour(timestamp_id) AS INTEGER) AS hour_,
             CAST(minute(timestamp_id) AS INTEGER) AS minute_,
             CAST(second(timestamp_id) AS INTEGER) AS second_ FROM facts""",
    "staging_station_status_build": """
      SELECT station_id, network_id, timestamp_id, free_bikes, empty_slots, ebikes, normal_bikes, slots
      FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY timestamp_id DESC) AS rn
            FROM facts) WHERE rn = 1""",
    "station_message_rejects": f"""
      SELECT seq, enqueued_at,
             CASE WHEN length(raw) = 0 THEN 'empty' WHEN NOT json_valid(t) THEN 'not_json'
                  ELSE 'no_network' END AS reason, raw AS body_text
      FROM st_msgs WHERE NOT {_usable("t", "network")}""",
    "station_reading_rejects": """
      SELECT seq, pos, network_id, station_id,
             CASE WHEN station_id IS NULL THEN 'null_station_id' ELSE 'bad_coordinates' END AS reason
      FROM st_flat WHERE station_id IS NULL OR latitude IS NULL OR longitude IS NULL OR isnan(latitude)
        OR isnan(longitude) OR NOT (latitude BETWEEN -90 AND 90) OR NOT (longitude BETWEEN -180 AND 180)
      UNION ALL
      SELECT seq, pos, network_id, station_id,
             CASE WHEN last_updated_tz IS NULL THEN 'null_time' ELSE 'unknown_network' END
      FROM st_dedup WHERE last_updated_tz IS NULL OR network_id IS NULL
        OR network_id NOT IN (SELECT network_id FROM dim_networks)""",
    "station_summary": """
      SELECT count(*) AS total_stations, avg(free_bikes) AS avg_free_bikes,
             avg(empty_slots) AS avg_empty_slots,
             100.0 * count(*) FILTER (WHERE has_ebikes) / nullif(count(*), 0) AS pct_with_ebikes
      FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY last_updated_tz DESC NULLS LAST,
                                         enqueued_at DESC, seq DESC, pos DESC) AS rn FROM st_dedup)
      WHERE rn = 1""",
    "top_name_prefix": """
      SELECT CAST(row_number() OVER (ORDER BY stations DESC, prefix) AS INTEGER) AS rank, prefix, stations
      FROM (SELECT split_part(station_name, ' ', 1) AS prefix, count(*) AS stations FROM dim_stations
            WHERE station_name IS NOT NULL AND station_name <> '' GROUP BY 1)
      ORDER BY stations DESC, prefix LIMIT 5""",
    "availability_by_network": """
      SELECT d.country, d.city, f.network_id, d.network_name, count(DISTINCT f.station_id) AS stations,
             count(*) AS readings, avg(f.free_bikes) AS avg_free_bikes, avg(f.empty_slots) AS avg_empty_slots
      FROM facts f JOIN dim_networks d USING (network_id)
      GROUP BY d.country, d.city, f.network_id, d.network_name""",
    "availability_trend": """
      SELECT network_id, strftime(timestamp_id, '%Y-%m-%d') AS date, CAST(hour(timestamp_id) AS INTEGER) AS hour_,
             count(*) AS readings, avg(free_bikes) AS avg_free_bikes
      FROM facts GROUP BY ALL""",
    "availability_rollup": """
      SELECT CASE grouping(d.country, d.city, f.network_id) WHEN 0 THEN 'network' WHEN 1 THEN 'city'
                  WHEN 3 THEN 'country' ELSE 'total' END AS level,
             d.country, d.city, f.network_id, count(*) AS readings, avg(f.free_bikes) AS avg_free_bikes
      FROM facts f JOIN dim_networks d USING (network_id)
      GROUP BY ROLLUP (d.country, d.city, f.network_id)""",
    "ebike_share_by_network": """
      SELECT coalesce(a.network_id, b.network_id) AS network_id, a.ebike_share,
             coalesce(b.n, 0) AS stations_with_ebikes
      FROM (SELECT network_id,
                   sum(ebikes) FILTER (WHERE ebikes IS NOT NULL AND free_bikes IS NOT NULL)
                   / nullif(sum(free_bikes) FILTER (WHERE ebikes IS NOT NULL AND free_bikes IS NOT NULL), 0)
                   AS ebike_share FROM facts GROUP BY network_id) a
      FULL OUTER JOIN (SELECT network_id, count(*) FILTER (WHERE has_ebikes) AS n FROM dim_stations
                       GROUP BY network_id) b ON a.network_id = b.network_id""",
    "network_rebalancing_snapshot": """
      SELECT network_id, count(*) AS stations, count(*) FILTER (WHERE free_bikes = 0) AS empty,
             count(*) FILTER (WHERE empty_slots = 0) AS "full",
             count(*) FILTER (WHERE is_renting = FALSE) AS not_renting, max(timestamp_id) AS as_of
      FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY timestamp_id DESC) AS rn
            FROM facts) WHERE rn = 1 GROUP BY network_id""",
    "network_daily_report": """
      SELECT f.network_id, strftime(f.timestamp_id, '%Y-%m-%d') AS date, d.country, d.city,
             count(DISTINCT f.station_id) AS stations_reporting, count(*) AS readings,
             avg(f.free_bikes) AS avg_free_bikes, count(*) FILTER (WHERE f.free_bikes = 0) AS empty_readings,
             count(*) FILTER (WHERE f.empty_slots = 0) AS full_readings
      FROM facts f JOIN dim_networks d USING (network_id) GROUP BY ALL""",
    "station_freshness": """
      SELECT station_id, arg_max(network_id, (CASE WHEN last_updated_tz IS NULL THEN 0 ELSE 1 END,
                                              last_updated_tz, enqueued_at, seq, pos)) AS network_id,
             max(last_updated_tz) AS last_update,
             (epoch_us((SELECT max(enqueued_at) FROM station_feed)) - epoch_us(max(last_updated_tz))) / 60e6
               AS age_minutes,
             max(last_updated_tz) IS NULL OR (epoch_us((SELECT max(enqueued_at) FROM station_feed))
               - epoch_us(max(last_updated_tz))) / 60e6 > 15 AS stale
      FROM st_dedup GROUP BY station_id""",
    "stuck_stations": """
      SELECT * FROM (
        SELECT station_id, arg_max(network_id, (enqueued_at, seq, pos)) AS network_id,
               max(last_updated_tz) AS last_update, max(enqueued_at) AS last_seen,
               (epoch_us(max(enqueued_at)) - epoch_us(max(last_updated_tz))) / 3600e6 AS hours_behind
        FROM st_clean GROUP BY station_id)
      WHERE last_update IS NOT NULL AND hours_behind > 24""",
    "fill_defaults": """
      SELECT station_id, last_updated_tz, network_id, coalesce(free_bikes, 0) AS free_bikes,
             coalesce(empty_slots, 0) AS empty_slots, coalesce(ebikes, 0) AS ebikes,
             coalesce(normal_bikes, 0) AS normal_bikes, coalesce(slots, 0) AS slots,
             coalesce(station_name, 'unknown') AS station_name, coalesce(address, 'unknown') AS address,
             coalesce(uid, 'unknown') AS uid, coalesce(city, 'unknown') AS city FROM st_dedup""",
    "check_fk_network": """
      SELECT network_id, count(*) AS readings FROM st_dedup
      WHERE network_id IS NOT NULL AND network_id NOT IN (SELECT network_id FROM dim_networks)
      GROUP BY network_id""",
    "check_fk_time": "SELECT station_id, network_id, timestamp_id FROM facts WHERE FALSE",
    "check_primary_key": """
      SELECT station_id, last_updated_tz, count(*) AS rows,
             count(DISTINCT (free_bikes, empty_slots, ebikes, normal_bikes, slots, is_renting, is_returning))
               AS variants
      FROM st_clean GROUP BY station_id, last_updated_tz
      HAVING count(*) > 1 OR last_updated_tz IS NULL""",
    "station_count_consistency_check": """
      SELECT station_id, last_updated_tz, network_id, 'over_capacity' AS rule FROM st_dedup
        WHERE free_bikes + empty_slots > slots
      UNION ALL SELECT station_id, last_updated_tz, network_id, 'bike_split_mismatch' FROM st_dedup
        WHERE ebikes + normal_bikes <> free_bikes
      UNION ALL SELECT station_id, last_updated_tz, network_id, 'negative_count' FROM st_dedup
        WHERE free_bikes < 0 OR empty_slots < 0 OR ebikes < 0 OR normal_bikes < 0 OR slots < 0""",
    "station_id_conflicts": """
      SELECT station_id, count(DISTINCT network_id) AS networks,
             list_sort(list(DISTINCT network_id)) AS network_ids, count(*) AS readings
      FROM st_clean WHERE network_id IS NOT NULL GROUP BY station_id
      HAVING count(DISTINCT network_id) >= 2""",
    "station_turnover_daily": """
      SELECT station_id, strftime(timestamp_id, '%Y-%m-%d') AS date,
             arg_min(network_id, timestamp_id) AS network_id, count(*) AS readings,
             coalesce(sum(step), 0) AS turnover
      FROM (SELECT *, abs(free_bikes - lag(free_bikes) OVER (PARTITION BY station_id ORDER BY timestamp_id))
                      AS step FROM facts) GROUP BY ALL""",
    "station_change_detection": f"""
      SELECT {_FACT_COLS} FROM (
        SELECT *, lag((free_bikes, empty_slots, ebikes, normal_bikes, slots, is_renting, is_returning))
                  OVER (PARTITION BY station_id ORDER BY timestamp_id) AS prev,
                  row_number() OVER (PARTITION BY station_id ORDER BY timestamp_id) AS rn FROM facts)
      WHERE rn = 1 OR prev IS DISTINCT FROM
            (free_bikes, empty_slots, ebikes, normal_bikes, slots, is_renting, is_returning)""",
}

WEATHER_QUERIES = {
    "weather_flatten": "SELECT * EXCLUDE (weather_condition) FROM wt_flat",
    "weather_dedup": "SELECT * EXCLUDE (weather_condition) FROM wt_dedup",
    "weather_feed_load": "SELECT * FROM fact_weather",
    "weather_feed_stream": "SELECT * FROM fact_weather",
    "weather_message_rejects": f"""
      SELECT seq, enqueued_at,
             CASE WHEN length(raw) = 0 THEN 'empty' WHEN NOT json_valid(t) THEN 'not_json'
                  ELSE 'no_location' END AS reason, raw AS body_text
      FROM wt_msgs WHERE NOT {_usable("t", "location")}""",
    "weather_range_check": """
      SELECT country, city, weather_latitude, weather_longitude, localtime_tz, 'humidity_range' AS rule
        FROM fact_weather WHERE NOT (humidity BETWEEN 0 AND 100)
      UNION ALL SELECT country, city, weather_latitude, weather_longitude, localtime_tz, 'negative_wind'
        FROM fact_weather WHERE wind_mph < 0
      UNION ALL SELECT country, city, weather_latitude, weather_longitude, localtime_tz, 'temp_range'
        FROM fact_weather WHERE NOT (temp_c BETWEEN -90 AND 60)
      UNION ALL SELECT country, city, weather_latitude, weather_longitude, localtime_tz, 'unparsed_time'
        FROM fact_weather WHERE last_updated_tz IS NULL""",
}

POLL_QUERIES = {
    "poll_health_daily": """
      SELECT feed, strftime(requested_at, '%Y-%m-%d') AS date, count(*) AS attempts,
             count(*) FILTER (WHERE status = 200) AS ok,
             count(*) FILTER (WHERE status IS NOT NULL AND status <> 200) AS http_errors,
             count(*) FILTER (WHERE status IS NULL) AS transport_errors, avg(latency_ms) AS avg_latency_ms
      FROM poll_log GROUP BY ALL""",
    "poll_response_filter": """
      SELECT attempt_id, feed, request_key, coalesce(status = 200, FALSE) AS published,
             CASE WHEN status = 200 THEN NULL WHEN status IS NULL THEN 'transport_error'
                  ELSE 'http_' || CAST(status AS VARCHAR) END AS reason FROM poll_log""",
    "poll_gaps": """
      SELECT request_key, prev AS gap_start, requested_at AS gap_end,
             (epoch_us(requested_at) - epoch_us(prev)) / 60e6 AS minutes
      FROM (SELECT *, lag(requested_at) OVER (PARTITION BY request_key ORDER BY requested_at, attempt_id)
                      AS prev FROM poll_log WHERE feed = 'stations' AND status = 200)
      WHERE (epoch_us(requested_at) - epoch_us(prev)) / 60e6 > 15""",
    "feed_duplicate_audit": """
      SELECT 'stations' AS feed, strftime(enqueued_at, '%Y-%m-%d') AS date, count(*) AS rows,
             count(DISTINCT seq) AS distinct_seq, count(DISTINCT body) AS distinct_bodies
      FROM station_feed GROUP BY ALL
      UNION ALL
      SELECT 'weather', strftime(enqueued_at, '%Y-%m-%d'), count(*), count(DISTINCT seq),
             count(DISTINCT body) FROM weather_feed GROUP BY ALL""",
}

NETWORK_QUERIES = {
    "network_catalog_load": "SELECT * FROM dim_networks",
    "network_ids_export": "SELECT DISTINCT network_id FROM dim_networks WHERE network_id IS NOT NULL",
    "network_catalog_flatten": """
      SELECT doc_id, fetched_at, pos, network_id, network_name,
             CASE WHEN has_location THEN latitude END AS latitude,
             CASE WHEN has_location THEN longitude END AS longitude,
             CASE WHEN has_location THEN city END AS city, CASE WHEN has_location THEN country END AS country,
             company, company_count FROM cat_rows""",
}


def _base_statements() -> dict[str, str]:
    out = {}
    for name, final in STATION_QUERIES.items():
        out[name] = f"WITH {NETWORK_CTES.strip()},\n{STATION_CTES.strip()}\n{final}"
    for name, final in WEATHER_QUERIES.items():
        out[name] = f"WITH {WEATHER_CTES.strip()}\n{final}"
    for name, final in POLL_QUERIES.items():
        out[name] = final
    for name, final in NETWORK_QUERIES.items():
        out[name] = f"WITH {NETWORK_CTES.strip()}\n{final}"
    return out


def _instant(local: str, zone: str) -> str:
    """Wall-clock ``local`` in ``zone`` as an instant; a repeated hour takes the earlier instant."""
    later = f"timezone({zone}, {local})"
    earlier = f"(timezone({zone}, {local} - INTERVAL 1 HOUR) + INTERVAL 1 HOUR)"
    return (f"(CASE WHEN timezone({zone}, {earlier}) = {local} AND {earlier} < {later} "
            f"THEN {earlier} ELSE {later} END)")


ASOF_CTES = f"""
obs AS (
  SELECT nw.network_id, {_instant("fw.last_updated_tz", "nw.tz_name")} AS weather_at,
         fw.weather_latitude, fw.weather_longitude, fw.temp_c, fw.humidity, fw.weather_condition
  FROM fact_weather fw JOIN network_weather nw
    ON fw.city = nw.weather_name AND fw.country = nw.weather_country
  WHERE nw.tz_name IS NOT NULL AND fw.last_updated_tz IS NOT NULL
),
best_obs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY network_id, weather_at
                                 ORDER BY weather_latitude, weather_longitude) AS rn FROM obs) WHERE rn = 1
),
asof_rows AS (
  SELECT f.station_id, f.timestamp_id, f.network_id, f.free_bikes,
         CASE WHEN f.timestamp_id - b.weather_at <= INTERVAL 180 MINUTES THEN b.weather_at END AS weather_at,
         CASE WHEN f.timestamp_id - b.weather_at <= INTERVAL 180 MINUTES THEN b.temp_c END AS temp_c,
         CASE WHEN f.timestamp_id - b.weather_at <= INTERVAL 180 MINUTES THEN b.humidity END AS humidity,
         CASE WHEN f.timestamp_id - b.weather_at <= INTERVAL 180 MINUTES THEN b.weather_condition END
           AS weather_condition
  FROM facts f ASOF LEFT JOIN best_obs b
    ON f.network_id = b.network_id AND f.timestamp_id >= b.weather_at
)"""

ASOF_QUERIES = {
    "station_weather_asof": "SELECT * FROM asof_rows",
    "weather_correlation": """
      SELECT network_id,
             count(*) FILTER (WHERE free_bikes IS NOT NULL AND temp_c IS NOT NULL) AS pairs_temp,
             covar_samp(free_bikes, temp_c) / nullif(
               stddev_samp(CASE WHEN temp_c IS NOT NULL THEN free_bikes END)
               * stddev_samp(CASE WHEN free_bikes IS NOT NULL THEN temp_c END), 0) AS corr_temp,
             count(*) FILTER (WHERE free_bikes IS NOT NULL AND humidity IS NOT NULL) AS pairs_humidity,
             covar_samp(free_bikes, humidity) / nullif(
               stddev_samp(CASE WHEN humidity IS NOT NULL THEN free_bikes END)
               * stddev_samp(CASE WHEN free_bikes IS NOT NULL THEN humidity END), 0) AS corr_humidity
      FROM asof_rows GROUP BY network_id""",
    "availability_weather_hourly": """
      SELECT network_id, date_trunc('hour', timestamp_id) AS hour_start, count(*) AS readings,
             avg(free_bikes) AS avg_free_bikes, count(temp_c) AS weather_readings,
             avg(temp_c) AS avg_temp_c, avg(humidity) AS avg_humidity
      FROM asof_rows GROUP BY ALL""",
    "weather_coverage_by_network": """
      SELECT network_id, count(*) AS readings, count(weather_at) AS with_weather,
             count(weather_at) / count(*) AS weather_share
      FROM asof_rows GROUP BY network_id""",
    "rain_effect": """
      SELECT network_id,
             count(*) FILTER (WHERE lower(weather_condition) LIKE '%rain%') AS rain_readings,
             avg(free_bikes) FILTER (WHERE lower(weather_condition) LIKE '%rain%') AS avg_free_rain,
             count(*) FILTER (WHERE lower(weather_condition) NOT LIKE '%rain%') AS dry_readings,
             avg(free_bikes) FILTER (WHERE lower(weather_condition) NOT LIKE '%rain%') AS avg_free_dry
      FROM asof_rows WHERE weather_condition IS NOT NULL AND free_bikes IS NOT NULL GROUP BY network_id""",
}

MORE_STATION_QUERIES = {
    "availability_heatmap": """
      SELECT f.network_id, CAST(isodow(timezone(nw.tz_name, f.timestamp_id)) AS INTEGER) AS weekday,
             CAST(hour(timezone(nw.tz_name, f.timestamp_id)) AS INTEGER) AS hour, count(*) AS readings,
             avg(CASE WHEN f.free_bikes IS NOT NULL AND f.slots > 0 THEN f.free_bikes / f.slots END) AS avg_fill
      FROM facts f JOIN network_weather nw ON f.network_id = nw.network_id
      WHERE nw.tz_name IS NOT NULL GROUP BY ALL""",
    "top_busiest_stations": """
      SELECT network_id, CAST(rank AS INTEGER) AS rank, station_id, turnover FROM (
        SELECT network_id, station_id, turnover,
               row_number() OVER (PARTITION BY network_id ORDER BY turnover DESC, station_id) AS rank
        FROM (SELECT network_id, station_id, sum(turnover) AS turnover FROM (
                SELECT station_id, strftime(timestamp_id, '%Y-%m-%d') AS date,
                       arg_min(network_id, timestamp_id) AS network_id, coalesce(sum(step), 0) AS turnover
                FROM (SELECT *, abs(free_bikes - lag(free_bikes) OVER (PARTITION BY station_id
                                                                       ORDER BY timestamp_id)) AS step
                      FROM facts) GROUP BY ALL) GROUP BY ALL))
      WHERE rank <= 10""",
    "station_outage_sessions": """
      , marked AS (
        SELECT *, CASE WHEN free_bikes = 0 AND coalesce(lag(free_bikes) OVER w, -1) <> 0
                       THEN 1 ELSE 0 END AS starts FROM facts WHERE free_bikes IS NOT NULL
        WINDOW w AS (PARTITION BY station_id ORDER BY timestamp_id)
      ), numbered AS (
        SELECT *, sum(starts) OVER (PARTITION BY station_id ORDER BY timestamp_id) AS session FROM marked
      ), runs AS (
        SELECT station_id, session, arg_min(network_id, timestamp_id) AS network_id,
               min(timestamp_id) AS started_at, count(*) AS readings
        FROM numbered WHERE free_bikes = 0 GROUP BY station_id, session
      )
      SELECT r.station_id, r.network_id, r.started_at,
             (SELECT min(f.timestamp_id) FROM facts f WHERE f.station_id = r.station_id
                AND f.timestamp_id > r.started_at AND f.free_bikes > 0) AS ended_at,
             r.readings,
             (epoch_us((SELECT min(f.timestamp_id) FROM facts f WHERE f.station_id = r.station_id
                AND f.timestamp_id > r.started_at AND f.free_bikes > 0)) - epoch_us(r.started_at)) / 60e6
               AS minutes
      FROM runs r""",
    "station_empty_full_time": """
      , held AS (
        SELECT station_id, free_bikes, empty_slots, timestamp_id AS t0,
               least(coalesce((epoch_us(lead(timestamp_id) OVER (PARTITION BY station_id ORDER BY timestamp_id))
                               - epoch_us(timestamp_id)) / 60e6, 60), 60) AS mins
        FROM facts
      ), pieces AS (
        SELECT station_id, free_bikes, empty_slots, strftime(t0, '%Y-%m-%d') AS date,
               least(mins, (epoch_us(date_trunc('day', t0) + INTERVAL 1 DAY) - epoch_us(t0)) / 60e6) AS m
        FROM held
        UNION ALL
        SELECT station_id, free_bikes, empty_slots,
               strftime(date_trunc('day', t0) + INTERVAL 1 DAY, '%Y-%m-%d'),
               mins - least(mins, (epoch_us(date_trunc('day', t0) + INTERVAL 1 DAY) - epoch_us(t0)) / 60e6)
        FROM held
      )
      SELECT station_id, date, sum(m) AS minutes_observed,
             coalesce(sum(m) FILTER (WHERE free_bikes = 0), 0) AS minutes_empty,
             coalesce(sum(m) FILTER (WHERE empty_slots = 0), 0) AS minutes_full
      FROM pieces WHERE m > 0 GROUP BY ALL""",
    "check_string_length": """
      SELECT table_name, key_value, substr(column_name, 3) AS column_name,
             CAST(length(v) AS INTEGER) AS char_length FROM (
        SELECT 'dim_bike_networks' AS table_name, network_id AS key_value, column_name, v FROM (
          UNPIVOT (SELECT network_id, network_id AS c_network_id, network_name AS c_network_name,
                          city AS c_city, country AS c_country, company AS c_company FROM dim_networks)
          ON c_network_id, c_network_name, c_city, c_country, c_company INTO NAME column_name VALUE v)
        UNION ALL
        SELECT 'dim_bike_stations', station_id, column_name, v FROM (
          UNPIVOT (SELECT station_id, station_id AS c_station_id, network_id AS c_network_id,
                          station_name AS c_station_name, city AS c_city, country AS c_country,
                          address AS c_address, uid AS c_uid FROM dim_stations)
          ON c_station_id, c_network_id, c_station_name, c_city, c_country, c_address, c_uid
          INTO NAME column_name VALUE v))
      WHERE length(v) > 255""",
}

MORE_WEATHER_QUERIES = {
    "weather_times_utc": f"""
      SELECT fw.country, fw.city, fw.weather_latitude, fw.weather_longitude, fw.localtime_tz, z.tz_name,
             {_instant("fw.last_updated_tz", "z.tz_name")} AS last_updated_utc,
             {_instant("fw.localtime_tz", "z.tz_name")} AS localtime_utc
      FROM fact_weather fw JOIN (SELECT DISTINCT weather_name, weather_country, tz_name FROM network_weather
                                 WHERE tz_name IS NOT NULL) z
        ON fw.city = z.weather_name AND fw.country = z.weather_country""",
    "weather_change_detection": """
      SELECT country, city, weather_latitude, weather_longitude, localtime_tz, last_updated_tz, temp_c,
             feelslike_c, heat_index, wind_mph, wind_degree, wind_dir, humidity, cloud, weather_condition
      FROM (SELECT *, lag((temp_c, feelslike_c, heat_index, wind_mph, wind_degree, wind_dir, humidity, cloud,
                           weather_condition)) OVER w AS prev, row_number() OVER w AS rn
            FROM fact_weather WHERE last_updated_tz IS NOT NULL
            WINDOW w AS (PARTITION BY country, city
                         ORDER BY last_updated_tz, localtime_tz, weather_latitude, weather_longitude))
      WHERE rn = 1 OR prev IS DISTINCT FROM (temp_c, feelslike_c, heat_index, wind_mph, wind_degree, wind_dir,
                                             humidity, cloud, weather_condition)""",
}

MORE_POLL_QUERIES = {
}

def reference_sql() -> dict[str, str]:
    """Complete DuckDB statements keyed by job name."""
    out = _base_statements()
    st = f"WITH {NETWORK_CTES.strip()},\n{STATION_CTES.strip()}"
    for name, final in MORE_STATION_QUERIES.items():
        out[name] = f"{st}\n{final}"
    for name, final in ASOF_QUERIES.items():
        out[name] = f"{st},\n{WEATHER_CTES.strip()},\n{ASOF_CTES.strip()}\n{final}"
    for name, final in MORE_WEATHER_QUERIES.items():
        out[name] = f"WITH {WEATHER_CTES.strip()}\n{final}"
    out.update(MORE_POLL_QUERIES)
    out.update(catalog_and_profile_sql())
    out["feed_lateness_profile"] = LATENESS_SQL
    return out


_DESC = "network_name, latitude, longitude, city, country, company"

CATALOG_HISTORY_CTES = f"""
doc_seq AS (
  SELECT doc_id, fetched_at, row_number() OVER (ORDER BY fetched_at, doc_id) AS idx,
         lag(doc_id) OVER (ORDER BY fetched_at, doc_id) AS prev_doc_id FROM cat_docs
),
listed AS (
  SELECT l.*, d.idx FROM (
    SELECT doc_id, fetched_at, network_id, network_name, latitude, longitude, city, country, company,
           row_number() OVER (PARTITION BY doc_id, network_id ORDER BY pos) AS rn
    FROM cat_rows WHERE network_id IS NOT NULL) l JOIN doc_seq d USING (doc_id) WHERE rn = 1
)"""

CATALOG_HISTORY_QUERIES = {
    "network_catalog_changes": f"""
      , pairs AS (SELECT doc_id, prev_doc_id FROM doc_seq WHERE prev_doc_id IS NOT NULL)
      , cur AS (SELECT p.doc_id, p.prev_doc_id, l.network_id, ({_DESC}) AS d FROM pairs p
                JOIN listed l ON l.doc_id = p.doc_id)
      , prv AS (SELECT p.doc_id, p.prev_doc_id, l.network_id, ({_DESC}) AS d FROM pairs p
                JOIN listed l ON l.doc_id = p.prev_doc_id)
      , both_sides AS (
          SELECT coalesce(c.doc_id, p.doc_id) AS doc_id, coalesce(c.prev_doc_id, p.prev_doc_id) AS prev_doc_id,
                 coalesce(c.network_id, p.network_id) AS network_id, c.d AS cd, p.d AS pd,
                 c.network_id IS NOT NULL AS in_cur, p.network_id IS NOT NULL AS in_prev
          FROM cur c FULL OUTER JOIN prv p ON c.doc_id = p.doc_id AND c.network_id = p.network_id)
      SELECT doc_id, prev_doc_id, network_id, 'added' AS change FROM both_sides WHERE NOT in_prev
      UNION ALL SELECT doc_id, prev_doc_id, network_id, 'removed' FROM both_sides WHERE NOT in_cur
      UNION ALL SELECT doc_id, prev_doc_id, network_id, 'renamed' FROM both_sides
        WHERE in_cur AND in_prev AND cd[1] IS DISTINCT FROM pd[1]
      UNION ALL SELECT doc_id, prev_doc_id, network_id, 'relocated' FROM both_sides
        WHERE in_cur AND in_prev AND (cd[2], cd[3], cd[4], cd[5]) IS DISTINCT FROM (pd[2], pd[3], pd[4], pd[5])
      UNION ALL SELECT doc_id, prev_doc_id, network_id, 'company_changed' FROM both_sides
        WHERE in_cur AND in_prev AND cd[6] IS DISTINCT FROM pd[6]""",
    "network_history": f"""
      , marked AS (
          SELECT *, CASE WHEN lag(idx) OVER w IS NULL OR lag(idx) OVER w <> idx - 1
                              OR lag(({_DESC})) OVER w IS DISTINCT FROM ({_DESC}) THEN 1 ELSE 0 END AS new_v
          FROM listed WINDOW w AS (PARTITION BY network_id ORDER BY idx))
      , numbered AS (SELECT *, sum(new_v) OVER (PARTITION BY network_id ORDER BY idx) AS v FROM marked)
      , versions AS (
          SELECT network_id, v, arg_min(({_DESC}), idx) AS d, min(fetched_at) AS valid_from,
                 max(idx) AS last_idx FROM numbered GROUP BY network_id, v)
      SELECT x.network_id, x.d[1] AS network_name, x.d[2] AS latitude, x.d[3] AS longitude, x.d[4] AS city,
             x.d[5] AS country, x.d[6] AS company, x.valid_from, n.fetched_at AS valid_to,
             n.fetched_at IS NULL AS is_current
      FROM versions x LEFT JOIN doc_seq n ON n.idx = x.last_idx + 1""",
}

# Columns of the flattened feeds and whether a zero count applies (numeric types).
STATION_FLAT_COLUMNS = [
    ("seq", True), ("enqueued_at", False), ("pos", True), ("network_id", False), ("city", False),
    ("country", False), ("station_id", False), ("station_name", False), ("latitude", True),
    ("longitude", True), ("free_bikes", True), ("empty_slots", True), ("uid", False), ("number", True),
    ("is_renting", False), ("is_returning", False), ("last_updated", True), ("address", False),
    ("slots", True), ("normal_bikes", True), ("ebikes", True), ("has_ebikes", False)]
WEATHER_FLAT_COLUMNS = [
    ("seq", True), ("enqueued_at", False), ("city", False), ("country", False), ("weather_latitude", True),
    ("weather_longitude", True), ("localtime", False), ("last_updated", False), ("temp_c", True),
    ("wind_mph", True), ("wind_degree", True), ("wind_dir", False), ("humidity", True), ("cloud", True),
    ("feelslike_c", True), ("heatindex_c", True)]


def _profile(table: str, columns) -> str:
    parts = []
    for name, numeric in columns:
        zeros = f"count(*) FILTER (WHERE {name} = 0)" if numeric else "CAST(NULL AS BIGINT)"
        parts.append(f"SELECT '{name}' AS column_name, count(*) AS rows, "
                     f"count(*) FILTER (WHERE {name} IS NULL) AS nulls, {zeros} AS zeros, "
                     f"count(*) FILTER (WHERE {name} IS NULL) / nullif(count(*), 0) AS null_rate FROM {table}")
    return "\n      UNION ALL ".join(parts)


def catalog_and_profile_sql() -> dict[str, str]:
    out = {}
    for name, final in CATALOG_HISTORY_QUERIES.items():
        out[name] = f"WITH {NETWORK_CTES.strip()},\n{CATALOG_HISTORY_CTES.strip()}\n{final}"
    out["completeness_profile_stations"] = (
        f"WITH {NETWORK_CTES.strip()},\n{STATION_CTES.strip()}\n{_profile('st_flat', STATION_FLAT_COLUMNS)}")
    out["completeness_profile_weather"] = (
        f"WITH {WEATHER_CTES.strip()}\n{_profile('wt_flat', WEATHER_FLAT_COLUMNS)}")
    return out


LATENESS_SQL = f"""
WITH st AS (
  SELECT 'stations' AS feed, seq, enqueued_at,
         list_min(list_transform(
           json_extract_string(TRY_CAST(t AS JSON), '$.network.stations[*].timestamp'),
           lambda x: TRY_CAST(x AS TIMESTAMPTZ))) AS polled_at
  FROM (SELECT seq, any_value(enqueued_at) AS enqueued_at, any_value({_NAN_FIX}) AS t
        FROM station_feed GROUP BY seq)
  WHERE {_usable("t", "network")}
), wt AS (
  SELECT 'weather' AS feed, seq, enqueued_at,
         to_timestamp({_int(_j("TRY_CAST(t AS JSON)", "$.location.localtime_epoch"), "BIGINT")}) AS polled_at
  FROM (SELECT seq, any_value(enqueued_at) AS enqueued_at, any_value({_NAN_FIX}) AS t
        FROM weather_feed GROUP BY seq)
  WHERE {_usable("t", "location")}
), lags AS (
  SELECT feed, enqueued_at, (epoch_us(enqueued_at) - epoch_us(polled_at)) / 60e6 AS lag
  FROM (SELECT * FROM st UNION ALL SELECT * FROM wt) WHERE polled_at IS NOT NULL
)
SELECT feed, strftime(enqueued_at, '%Y-%m-%d') AS date,
       CASE WHEN lag < 1 THEN '<1m' WHEN lag < 10 THEN '1-10m' WHEN lag < 60 THEN '10-60m' ELSE '>=60m' END
         AS bucket, count(*) AS messages
FROM lags GROUP BY ALL"""
