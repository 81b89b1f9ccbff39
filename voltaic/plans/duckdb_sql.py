"""The jobs' results stated as DuckDB SQL over the same tables.

Each constant is one SELECT over the input tables registered as views under
their own names (``property_logs``, ``meter_exports``, ``series_files``,
``entity_docs``, ``places``).  They state what a job returns in a second,
independent engine, and the test suite compares every job with its
statement.  Later statements build on earlier ones as common table
expressions, so a rule is written once.
"""

from __future__ import annotations

# Trimmed text, as the jobs trim it (any white space at either end).
_TRIM = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
_NUMBER_SHAPE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _wall_clock(c: str) -> str:
    t = _TRIM.format(c=c)
    return (
        f"CASE WHEN regexp_full_match({t}, '{_TIME_SHAPE}') THEN TRY_CAST(replace("
        f"regexp_replace({t}, '(Z|[+-]\\d{{2}}:\\d{{2}})$', ''), 'T', ' ') AS TIMESTAMP) END"
    )


def _number(c: str) -> str:
    t = _TRIM.format(c=c)
    return (
        f"CASE WHEN regexp_full_match({t}, '{_NUMBER_SHAPE}') AND isfinite(TRY_CAST({t} AS DOUBLE)) "
        f"THEN TRY_CAST({t} AS DOUBLE) END"
    )


def _parts(c: str = "entity_id") -> str:
    """Type, room and name columns parsed from an entity URN."""
    p = f"string_split({c}, ':')"
    n = f"len({p})"
    dev = f"({p}[3] = 'EnergyDevice' AND {n} = 5)"
    sen = f"({p}[3] = 'Sensor' AND {n} = 4)"
    return (
        f"CASE WHEN {n} < 3 THEN 'Unknown' ELSE {p}[3] END AS entity_kind, "
        f"CASE WHEN {n} < 3 THEN 'Unknown' WHEN {dev} THEN {p}[4] "
        f"WHEN {sen} THEN split_part({p}[4], '_', 1) ELSE 'Unknown' END AS room, "
        f"CASE WHEN {n} < 3 THEN 'Unknown' WHEN {dev} THEN {p}[5] "
        f"WHEN {sen} THEN (CASE WHEN strpos({p}[4], '_') > 0 "
        f"THEN substr({p}[4], strpos({p}[4], '_') + 1) ELSE '' END) ELSE 'Unknown' END AS name"
    )


READ_PROPERTY_LOGS_SQL = f"""
SELECT building_id,
       regexp_replace(log_name, '_data\\.csv$', '') AS property,
       CAST(line_no AS BIGINT) AS line_no,
       entity_id,
       {_number('value_text')} AS value,
       {_wall_clock('observed_at_text')} AS observed_at,
       unit_text AS unit
FROM property_logs
WHERE observed_at_text <> 'observedAt'
"""


def _last_per_day(readings: str, tiebreak: str) -> str:
    return f"""
SELECT building_id, entity_id, property, date, value, observed_at, readings FROM (
  SELECT building_id, entity_id, property, CAST(observed_at AS DATE) AS date, value, observed_at,
         row_number() OVER (PARTITION BY building_id, entity_id, property, CAST(observed_at AS DATE)
                            ORDER BY observed_at DESC, {tiebreak}) AS rn,
         count(*) OVER (PARTITION BY building_id, entity_id, property, CAST(observed_at AS DATE)) AS readings
  FROM ({readings}) r
  WHERE value IS NOT NULL AND observed_at IS NOT NULL
) WHERE rn = 1
"""


LAST_READING_PER_DAY_SQL = _last_per_day(READ_PROPERTY_LOGS_SQL, "line_no DESC")

DAILY_PROPERTY_MEANS_SQL = f"""
SELECT building_id, property, date,
       CASE WHEN entity_kind = 'EnergyDevice' THEN name ELSE room END AS label,
       avg(value) AS value, count(*) AS entities
FROM (SELECT *, {_parts()} FROM ({LAST_READING_PER_DAY_SQL}) l) x
GROUP BY ALL
"""


def _device_power(last: str) -> str:
    return f"""
SELECT building_id, date, name AS device, avg(value) AS power, count(*) AS devices
FROM (SELECT *, {_parts()} FROM ({last}) l WHERE property = 'activePower') x
GROUP BY building_id, date, name
"""


def _room_conditions(last: str) -> str:
    rows = f"""
SELECT *, {_parts()},
       CASE property WHEN 'temperature' THEN 'temperature' WHEN 'relativeHumidity' THEN 'humidity'
                     WHEN 'occupancy' THEN 'occupancy' END AS measure
FROM ({last}) l WHERE property IN ('temperature', 'relativeHumidity', 'occupancy')
"""
    return f"""
SELECT building_id, date, measure, room, avg(value) AS value, count(*) AS sensors
FROM ({rows}) a GROUP BY building_id, date, measure, room
UNION ALL
SELECT building_id, date, measure, NULL AS room, avg(value) AS value, count(*) AS sensors
FROM ({rows}) b GROUP BY building_id, date, measure
"""


DAILY_DEVICE_POWER_SQL = _device_power(LAST_READING_PER_DAY_SQL)
DAILY_ROOM_CONDITIONS_SQL = _room_conditions(LAST_READING_PER_DAY_SQL)

DEVICES = ["CoffeeMachine", "Desktop", "Fridge", "Kettle", "Microwave", "Printer", "WaterDispenser"]
ROOMS = ["Kitchen", "Lab", "Mailroom"]
MEASURES = ["temperature", "humidity", "occupancy"]
POWER_COLUMNS = [f"{d}_power" for d in DEVICES]
CONDITION_COLUMNS = [f"{r}_{m}" for m in MEASURES for r in [*ROOMS, "avg"]]
MEASURE_COLUMNS = [*POWER_COLUMNS, *CONDITION_COLUMNS, "total_power"]
SCREENED = [*POWER_COLUMNS, "total_power"]


def _daily(last: str) -> str:
    power = _device_power(last)
    rooms = _room_conditions(last)
    device_cols = ",\n       ".join(
        f"(SELECT power FROM dp WHERE dp.building_id = d.building_id AND dp.date = d.date "
        f"AND dp.device = '{dev}') AS {dev}_power"
        for dev in DEVICES
    )
    room_cols = []
    for m in MEASURES:
        for r in ROOMS:
            room_cols.append(
                f"(SELECT value FROM rc WHERE rc.building_id = d.building_id AND rc.date = d.date "
                f"AND rc.measure = '{m}' AND rc.room = '{r}') AS {r}_{m}"
            )
        room_cols.append(
            f"(SELECT value FROM rc WHERE rc.building_id = d.building_id AND rc.date = d.date "
            f"AND rc.measure = '{m}' AND rc.room IS NULL) AS avg_{m}"
        )
    room_sql = ",\n       ".join(room_cols)
    return f"""
WITH dp AS ({power}), rc AS ({rooms}),
days AS (SELECT building_id, date FROM dp UNION SELECT building_id, date FROM rc),
powered AS (SELECT DISTINCT building_id FROM ({last}) l WHERE property = 'activePower')
SELECT d.building_id, d.date,
       {device_cols},
       {room_sql},
       CAST(isodow(d.date) - 1 AS INTEGER) AS day_of_week,
       dayname(d.date) AS day_name,
       CASE WHEN isodow(d.date) - 1 >= 5 THEN 1 ELSE 0 END AS is_weekend,
       CAST(month(d.date) AS INTEGER) AS month,
       CAST(day(d.date) AS INTEGER) AS day_of_month,
       coalesce((SELECT sum(power) FROM dp WHERE dp.building_id = d.building_id AND dp.date = d.date), 0.0)
         AS total_power
FROM days d WHERE d.building_id IN (SELECT building_id FROM powered)
"""


DAILY_TABLE_SQL = _daily(LAST_READING_PER_DAY_SQL)

_CELLS = " UNION ALL ".join(
    f"SELECT building_id, date, '{c}' AS column_name, {c} AS value FROM daily" for c in MEASURE_COLUMNS
)
_POWER_CELLS = " UNION ALL ".join(
    f"SELECT building_id, date, '{c}' AS column_name, {c} AS value FROM daily" for c in SCREENED
)

DAILY_PROFILE_SQL = f"""
WITH daily AS ({DAILY_TABLE_SQL}), cells AS ({_CELLS})
SELECT building_id, column_name, count(*) AS days, min(date) AS first_date, max(date) AS last_date,
       count(*) FILTER (WHERE value IS NULL) AS missing, avg(value) AS mean,
       stddev_samp(value) AS std, min(value) AS min, max(value) AS max
FROM cells GROUP BY building_id, column_name
"""

EXPORT_DAILY_SENTINEL_SQL = f"""
WITH daily AS ({DAILY_TABLE_SQL})
SELECT building_id, date,
       {", ".join(f"coalesce({c}, -1.0) AS {c}" for c in [*POWER_COLUMNS, *CONDITION_COLUMNS])},
       day_of_week, day_name, is_weekend, month, day_of_month, coalesce(total_power, -1.0) AS total_power
FROM daily
"""


def _bounds(daily: str, k: float = 3.0) -> str:
    cells = " UNION ALL ".join(
        f"SELECT building_id, date, '{c}' AS column_name, {c} AS value FROM ({daily}) t" for c in SCREENED
    )
    return f"""
SELECT building_id, column_name, avg(value) AS mean, stddev_samp(value) AS std,
       avg(value) - {k} * stddev_samp(value) AS lower, avg(value) + {k} * stddev_samp(value) AS upper
FROM ({cells}) c GROUP BY building_id, column_name
"""


SIGMA_BOUNDS_SQL = _bounds(DAILY_TABLE_SQL)

LIST_OUTLIERS_SQL = f"""
WITH daily AS ({DAILY_TABLE_SQL}), cells AS ({_POWER_CELLS}), bounds AS ({SIGMA_BOUNDS_SQL})
SELECT c.building_id, c.date, c.column_name, c.value, b.lower, b.upper,
       CASE WHEN c.value < b.lower THEN 'low' ELSE 'high' END AS side
FROM cells c JOIN bounds b USING (building_id, column_name)
WHERE c.value IS NOT NULL AND (c.value < b.lower OR c.value > b.upper)
"""

_COLUMN_LIST = " UNION ALL ".join(f"SELECT '{c}' AS column_name, {i} AS pos" for i, c in enumerate(SCREENED))

OUTLIER_COUNTS_SQL = f"""
WITH daily AS ({DAILY_TABLE_SQL}), outliers AS ({LIST_OUTLIERS_SQL}),
days AS (SELECT building_id, count(*) AS days FROM daily GROUP BY building_id),
cols AS ({_COLUMN_LIST})
SELECT d.building_id, c.column_name,
       (SELECT count(*) FROM outliers o WHERE o.building_id = d.building_id AND o.column_name = c.column_name)
         AS outliers,
       d.days,
       100.0 * (SELECT count(*) FROM outliers o WHERE o.building_id = d.building_id
                AND o.column_name = c.column_name) / d.days AS pct
FROM days d CROSS JOIN cols c
UNION ALL
SELECT d.building_id, NULL AS column_name,
       (SELECT count(DISTINCT date) FROM outliers o WHERE o.building_id = d.building_id) AS outliers,
       d.days,
       100.0 * (SELECT count(DISTINCT date) FROM outliers o WHERE o.building_id = d.building_id) / d.days
FROM days d
"""

CLEAN_DAILY_TABLE_SQL = f"""
WITH daily AS ({DAILY_TABLE_SQL}), outliers AS ({LIST_OUTLIERS_SQL})
SELECT * FROM daily
WHERE NOT EXISTS (SELECT 1 FROM outliers o WHERE o.building_id = daily.building_id AND o.date = daily.date)
"""


def _stats(table: str, tag: str) -> str:
    cells = " UNION ALL ".join(
        f"SELECT building_id, '{c}' AS column_name, {c} AS value FROM {table}" for c in SCREENED
    )
    return f"""
SELECT building_id, column_name, avg(value) AS mean_{tag}, stddev_samp(value) AS std_{tag},
       max(value) AS max_{tag}
FROM ({cells}) c GROUP BY building_id, column_name
"""


CLEANING_REPORT_SQL = f"""
WITH daily AS ({DAILY_TABLE_SQL}), cleaned AS ({CLEAN_DAILY_TABLE_SQL}),
before AS ({_stats('daily', 'before')}), after AS ({_stats('cleaned', 'after')}),
rb AS (SELECT building_id, count(*) AS rows_before FROM daily GROUP BY building_id),
ra AS (SELECT building_id, count(*) AS rows_after FROM cleaned GROUP BY building_id)
SELECT b.building_id, b.column_name, b.mean_before, b.std_before, b.max_before,
       a.mean_after, a.std_after, a.max_after,
       CASE WHEN b.std_before IS NULL OR a.std_after IS NULL OR b.std_before = 0 THEN NULL
            ELSE 100.0 * (b.std_before - a.std_after) / b.std_before END AS std_reduction_pct,
       rb.rows_before, coalesce(ra.rows_after, 0) AS rows_after
FROM before b LEFT JOIN after a USING (building_id, column_name)
JOIN rb USING (building_id) LEFT JOIN ra USING (building_id)
"""

TOP_OUTLIER_COLUMNS_SQL = f"""
WITH counts AS ({OUTLIER_COUNTS_SQL}), cols AS ({_COLUMN_LIST})
SELECT building_id, CAST(rank AS INTEGER) AS rank, column_name, outliers FROM (
  SELECT c.building_id, c.column_name, c.outliers,
         row_number() OVER (PARTITION BY c.building_id ORDER BY c.outliers DESC, l.pos) AS rank
  FROM counts c JOIN cols l USING (column_name) WHERE c.outliers > 0
) WHERE rank <= 5
"""


def _clip(expr: str, lo: float, hi: float) -> str:
    return f"CASE WHEN ({expr}) IS NULL THEN NULL ELSE least(greatest({expr}, {lo}), {hi}) END"


_TQ = "(1 - abs(Kitchen_temperature - 22) / 10)"
_HQ = "(1 - abs(avg_humidity - 45) / 30)"

FEATURE_TABLE_SQL = f"""
WITH daily AS ({DAILY_TABLE_SQL}),
f AS (
  SELECT *,
    lag(total_power, 1) OVER w AS power_lag1,
    lag(total_power, 7) OVER w AS power_lag7,
    CASE WHEN count(total_power) OVER w3 = 3 THEN avg(total_power) OVER w3 END AS power_rolling_3d,
    CASE WHEN count(total_power) OVER w7 = 7 THEN avg(total_power) OVER w7 END AS power_rolling_7d,
    lag(Kitchen_temperature, 1) OVER w AS temp_lag1,
    CASE WHEN count(Kitchen_temperature) OVER w3 = 3 THEN avg(Kitchen_temperature) OVER w3 END
      AS temp_rolling_3d,
    lag(avg_occupancy, 1) OVER w AS occ_lag1,
    sin(2 * pi() * day_of_week / 7) AS day_sin,
    cos(2 * pi() * day_of_week / 7) AS day_cos,
    400 + 600 * avg_occupancy AS synthetic_co2,
    {_clip('0.8 * avg_occupancy', 0, 1)} AS synthetic_lighting,
    {_clip(f'0.6 * {_TQ} + 0.4 * {_HQ}', 0, 1)} AS synthetic_comfort_index,
    CASE WHEN count(total_power) OVER w7 = 7 AND total_power IS NOT NULL
              AND abs(total_power - avg(total_power) OVER w7) / (stddev_samp(total_power) OVER w7 + 1) > 0.5
         THEN 1.0 ELSE 0.0 END AS synthetic_anomaly
  FROM daily
  WINDOW w AS (PARTITION BY building_id ORDER BY date),
         w3 AS (PARTITION BY building_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
         w7 AS (PARTITION BY building_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT *,
  {_clip('22 - 4 * (synthetic_comfort_index - 0.5)', 18, 26)} AS synthetic_hvac_setpoint,
  {_clip(f'0.5 * (1 - (synthetic_co2 - 400) / 600) + 0.3 * {_TQ} + 0.2 * {_HQ}', 0, 1)}
    AS synthetic_air_quality
FROM f
"""

# ---------------------------------------------------------------- exports

_HEADER_OK = """(e.time_header IN ('_time', 'time', 'timestamp', 'Time') AND CASE
  WHEN m.entity_type = 'EnergyDevice' THEN (e.value_header IN ('_value', 'value', 'Value')
       OR e.value_header = m.name OR ends_with(e.value_header, '.mean_value'))
  WHEN m.entity_type = 'Sensor' THEN e.value_header = m.value_column
  ELSE false END)"""

_CLASSIFIED = f"""
SELECT m.building_id, m.entity_id, m.entity_type, m.property, m.unit,
       {_number('e.value_text')} AS value, {_wall_clock('e.time_text')} AS observed_at,
       e.file_path, e.line_no, e.time_text, e.value_text,
       CASE WHEN NOT {_HEADER_OK} THEN 'bad_header'
            WHEN {_wall_clock('e.time_text')} IS NULL THEN 'bad_time'
            WHEN e.value_text IS NULL OR {_TRIM.format(c='e.value_text')} = '' THEN 'gap'
            WHEN {_number('e.value_text')} IS NULL THEN 'bad_value' END AS reason
FROM meter_exports e JOIN series_files m ON e.file_path = m.file_path
"""

LOAD_METER_EXPORTS_SQL = f"""
SELECT building_id, entity_id, entity_type, property, unit, value, observed_at, file_path, line_no
FROM ({_CLASSIFIED}) c WHERE reason IS NULL
"""

QUARANTINE_EXPORT_LINES_SQL = f"""
SELECT file_path, line_no, building_id, time_text, value_text, reason
FROM ({_CLASSIFIED}) c WHERE reason IS NOT NULL
"""

NORMALIZE_EXPORT_TIMES_SQL = f"""
SELECT file_path, line_no, time_text, {_wall_clock('time_text')} AS observed_at FROM meter_exports
"""

UNMATCHED_EXPORT_FILES_SQL = """
WITH per_file AS (SELECT file_path, min(building_id) AS building_id, count(*) AS lines
                  FROM meter_exports GROUP BY file_path)
SELECT m.file_path, m.building_id, 'missing_file' AS issue, 0 AS lines
FROM series_files m WHERE m.file_path NOT IN (SELECT file_path FROM per_file)
UNION ALL
SELECT p.file_path, p.building_id, 'unlisted' AS issue, p.lines
FROM per_file p WHERE p.file_path NOT IN (SELECT file_path FROM series_files)
"""

EXPORT_INGEST_SUMMARY_SQL = f"""
WITH c AS ({_CLASSIFIED})
SELECT m.file_path, m.building_id, m.entity_id, m.property,
       count(c.file_path) AS lines,
       count(c.file_path) FILTER (WHERE c.reason IS NULL) AS accepted,
       min(c.observed_at) FILTER (WHERE c.reason IS NULL) AS first_at,
       max(c.observed_at) FILTER (WHERE c.reason IS NULL) AS last_at,
       CASE WHEN count(c.file_path) = 0 THEN NULL
            ELSE count(c.file_path) FILTER (WHERE c.reason IS NULL) / count(c.file_path) END AS accepted_share
FROM series_files m LEFT JOIN c ON c.file_path = m.file_path
GROUP BY m.file_path, m.building_id, m.entity_id, m.property
"""

INGEST_ROLLUP_SQL = f"""
WITH c AS ({_CLASSIFIED})
SELECT CASE grouping(building_id, entity_id, property) WHEN 0 THEN 'series' WHEN 1 THEN 'entity'
            WHEN 3 THEN 'building' ELSE 'fleet' END AS level,
       building_id, entity_id, property,
       count(*) AS lines,
       count(*) FILTER (WHERE reason IS NULL) AS accepted,
       min(observed_at) FILTER (WHERE reason IS NULL) AS first_at,
       max(observed_at) FILTER (WHERE reason IS NULL) AS last_at,
       count(*) FILTER (WHERE reason IS NULL) / count(*) AS accepted_share
FROM c GROUP BY ROLLUP (building_id, entity_id, property)
"""

EARLIEST_READINGS_SQL = f"""
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY building_id ORDER BY observed_at, file_path, line_no)
                 AS INTEGER) AS rank
  FROM ({LOAD_METER_EXPORTS_SQL}) r
) WHERE rank <= 200
"""

INITIAL_ENTITY_STATE_SQL = f"""
WITH r AS ({LOAD_METER_EXPORTS_SQL}),
series AS (
  SELECT building_id, entity_id, property, arg_min(unit, file_path) AS unit
  FROM series_files GROUP BY building_id, entity_id, property
),
firsts AS (
  SELECT building_id, entity_id, property, value, observed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY building_id, entity_id, property
                                 ORDER BY file_path, line_no) AS rn FROM r
  ) WHERE rn = 1
)
SELECT s.building_id, s.entity_id, s.property,
       coalesce(f.value, 0.0) AS value,
       coalesce(f.observed_at, TIMESTAMP '2024-07-01 00:00:00') AS observed_at,
       s.unit,
       CASE WHEN f.observed_at IS NULL THEN 'missing_data' ELSE 'ok' END AS status
FROM series s LEFT JOIN firsts f USING (building_id, entity_id, property)
"""

CURRENT_STATE_SQL = f"""
WITH r AS ({LOAD_METER_EXPORTS_SQL}),
known AS (SELECT DISTINCT building_id, entity_id FROM entity_docs),
acc AS (SELECT r.* FROM r JOIN known USING (building_id, entity_id))
SELECT building_id, entity_id, property, value, observed_at, unit, updates FROM (
  SELECT *, row_number() OVER (PARTITION BY building_id, entity_id, property
                               ORDER BY observed_at DESC, file_path DESC, line_no DESC) AS rn,
         count(*) OVER (PARTITION BY building_id, entity_id, property) AS updates
  FROM acc
) WHERE rn = 1
"""

LOG_COVERAGE_SQL = f"""
WITH e AS (SELECT DISTINCT building_id, entity_id, property, observed_at, value
           FROM ({LOAD_METER_EXPORTS_SQL}) x),
l AS (SELECT DISTINCT building_id, entity_id, property, observed_at, value
      FROM ({READ_PROPERTY_LOGS_SQL}) y WHERE value IS NOT NULL AND observed_at IS NOT NULL),
k AS (SELECT coalesce(e.building_id, l.building_id) AS building_id,
             coalesce(e.entity_id, l.entity_id) AS entity_id,
             coalesce(e.property, l.property) AS property,
             e.building_id IS NOT NULL AS in_export, l.building_id IS NOT NULL AS in_log
      FROM e FULL JOIN l ON e.building_id = l.building_id AND e.entity_id = l.entity_id
           AND e.property = l.property AND e.observed_at = l.observed_at AND e.value = l.value)
SELECT building_id, entity_id, property,
       count(*) FILTER (WHERE in_export) AS exported,
       count(*) FILTER (WHERE in_export AND in_log) AS logged,
       count(*) FILTER (WHERE in_export AND NOT in_log) AS missing_in_logs,
       count(*) FILTER (WHERE in_log AND NOT in_export) AS only_in_logs,
       CASE WHEN count(*) FILTER (WHERE in_export) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE in_export AND in_log)) / (count(*) FILTER (WHERE in_export)) END
         AS coverage
FROM k GROUP BY building_id, entity_id, property
"""

_EXPORT_READINGS_FOR_DAILY = f"""
SELECT * FROM ({LOAD_METER_EXPORTS_SQL}) x
WHERE property IN ('activePower', 'temperature', 'relativeHumidity', 'occupancy')
"""

EXPORTS_TO_DAILY_SQL = _daily(_last_per_day(_EXPORT_READINGS_FOR_DAILY, "file_path DESC, line_no DESC"))

# ---------------------------------------------------------------- entities

PARSE_ENTITY_IDS_SQL = f"""
SELECT building_id, entity_id, entity_kind AS type, room, name FROM (
  SELECT building_id, entity_id, {_parts()} FROM (
    SELECT building_id, entity_id FROM series_files UNION SELECT building_id, entity_id FROM entity_docs
  ) ids
) p
"""

SEED_ENTITIES_SQL = """
SELECT DISTINCT building_id, place_id AS entity_id, place_type AS entity_type, name,
       CASE place_type WHEN 'Floor' THEN 'refBuilding' WHEN 'Room' THEN 'refFloor' END AS rel,
       CASE WHEN place_type IN ('Floor', 'Room') THEN parent_id END AS target_id
FROM places
UNION ALL
SELECT building_id, entity_id, arg_min(entity_type, file_path) AS entity_type,
       arg_min(name, file_path) AS name, 'refRoom' AS rel,
       'urn:ngsi-ld:Room:' || arg_min(room, file_path) AS target_id
FROM series_files GROUP BY building_id, entity_id
"""

LATEST_ENTITY_DOCS_SQL = """
SELECT building_id, entity_id, entity_type, document, modified_at, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY building_id, entity_id ORDER BY modified_at DESC, document DESC)
           AS rn,
         count(*) OVER (PARTITION BY building_id, entity_id) AS versions
  FROM entity_docs
) WHERE rn = 1
"""

INSERT_ENTITIES_SQL = f"""
WITH stored AS ({LATEST_ENTITY_DOCS_SQL}), seed AS ({SEED_ENTITIES_SQL})
SELECT building_id, entity_id, entity_type, 'existing' AS origin FROM stored
UNION ALL
SELECT s.building_id, s.entity_id, s.entity_type, 'inserted' AS origin FROM seed s
WHERE NOT EXISTS (SELECT 1 FROM stored t WHERE t.building_id = s.building_id AND t.entity_id = s.entity_id)
"""

DELETE_ENTITIES_SQL = f"""
SELECT building_id, entity_id, entity_type FROM ({LATEST_ENTITY_DOCS_SQL}) s
"""

FIND_RELATED_ENTITIES_SQL = f"""
SELECT building_id, entity_id, entity_type FROM ({LATEST_ENTITY_DOCS_SQL}) s
WHERE json_extract_string(document, '$.refRoom.object') = 'urn:ngsi-ld:Room:Kitchen'
"""

# Statements per job name.
STATEMENTS = {
    "read_property_logs": READ_PROPERTY_LOGS_SQL,
    "last_reading_per_day": LAST_READING_PER_DAY_SQL,
    "daily_device_power": DAILY_DEVICE_POWER_SQL,
    "daily_room_conditions": DAILY_ROOM_CONDITIONS_SQL,
    "daily_property_means": DAILY_PROPERTY_MEANS_SQL,
    "daily_table": DAILY_TABLE_SQL,
    "daily_profile": DAILY_PROFILE_SQL,
    "export_daily_sentinel": EXPORT_DAILY_SENTINEL_SQL,
    "sigma_bounds": SIGMA_BOUNDS_SQL,
    "list_outliers": LIST_OUTLIERS_SQL,
    "outlier_counts": OUTLIER_COUNTS_SQL,
    "clean_daily_table": CLEAN_DAILY_TABLE_SQL,
    "cleaning_report": CLEANING_REPORT_SQL,
    "top_outlier_columns": TOP_OUTLIER_COLUMNS_SQL,
    "feature_table": FEATURE_TABLE_SQL,
    "load_meter_exports": LOAD_METER_EXPORTS_SQL,
    "quarantine_export_lines": QUARANTINE_EXPORT_LINES_SQL,
    "normalize_export_times": NORMALIZE_EXPORT_TIMES_SQL,
    "unmatched_export_files": UNMATCHED_EXPORT_FILES_SQL,
    "export_ingest_summary": EXPORT_INGEST_SUMMARY_SQL,
    "earliest_readings": EARLIEST_READINGS_SQL,
    "ingest_rollup": INGEST_ROLLUP_SQL,
    "initial_entity_state": INITIAL_ENTITY_STATE_SQL,
    "current_state": CURRENT_STATE_SQL,
    "log_coverage": LOG_COVERAGE_SQL,
    "exports_to_daily": EXPORTS_TO_DAILY_SQL,
    "parse_entity_ids": PARSE_ENTITY_IDS_SQL,
    "seed_entities": SEED_ENTITIES_SQL,
    "latest_entity_docs": LATEST_ENTITY_DOCS_SQL,
    "insert_entities": INSERT_ENTITIES_SQL,
    "delete_entities": DELETE_ENTITIES_SQL,
    "find_related_entities": FIND_RELATED_ENTITIES_SQL,
}
