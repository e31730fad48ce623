"""Reference SQL (DuckDB dialect) stating what the reports return.

Each statement reads the raw tables registered as views under their own
names and recomputes a report independently of the Spark code — its own
regex dialect (RE2), its own time parsing and its own ranking — so a shared
bug in the Spark expressions cannot hide.  Tests compare both.
"""

_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"

# Access lines parsed; one row per line with ok = the whole line parsed.
ACCESS_PARSED = rf"""
access_raw AS (
  SELECT line_id, message, shipped_at, rtrim(message, ' ' || chr(13)) AS t FROM access_lines
),
access_match AS (
  SELECT *,
    regexp_matches(t, '^([^ ]+) ([^ ]+) ([^ ]+) \[(\d{{2}}/(?:{_MONTHS})/\d{{4}}:\d{{2}}:\d{{2}}:\d{{2}} [+-]\d{{4}})\] "([^"]*)" (\d{{3}}) (\d+|-) "([^"]*)" "([^"]*)"$') AS m,
    regexp_extract(t, '^([^ ]+) ([^ ]+) ([^ ]+) \[(\d{{2}}/(?:{_MONTHS})/\d{{4}}:\d{{2}}:\d{{2}}:\d{{2}} [+-]\d{{4}})\] "([^"]*)" (\d{{3}}) (\d+|-) "([^"]*)" "([^"]*)"$',
      ['ip', 'ident', 'auth', 'ts', 'req', 'status', 'bytes', 'referrer', 'agent']) AS g
  FROM access_raw
),
access_typed AS (
  SELECT *, CASE WHEN m THEN try_strptime(g.ts, '%d/%b/%Y:%H:%M:%S %z') END AS tstz,
    string_split(g.req, ' ') AS toks
  FROM access_match
),
access_parsed AS (
  SELECT line_id, message, shipped_at,
    (m AND tstz IS NOT NULL) AS ok,
    g, tstz,
    (NOT list_contains(toks, '') AND len(toks) = 3 AND starts_with(toks[3], 'HTTP/')
       AND length(toks[3]) > 5) AS with_version,
    (NOT list_contains(toks, '') AND len(toks) = 2) AS without_version,
    toks
  FROM access_typed
),
access_structured AS (
  SELECT line_id, message, shipped_at,
    CASE WHEN ok THEN g.ip END AS clientip,
    CASE WHEN ok AND g.ident <> '-' THEN g.ident END AS ident,
    CASE WHEN ok AND g.auth <> '-' THEN g.auth END AS auth,
    CASE WHEN ok THEN timezone('UTC', tstz) END AS event_time,
    CASE WHEN ok AND g.req <> '-' AND (with_version OR without_version) THEN toks[1] END AS verb,
    CASE WHEN NOT ok OR g.req = '-' THEN NULL
         WHEN with_version OR without_version THEN toks[2] ELSE g.req END AS request,
    CASE WHEN ok AND g.req <> '-' AND with_version THEN substr(toks[3], 6) END AS httpversion,
    CASE WHEN ok THEN TRY_CAST(g.status AS INTEGER) END AS response,
    CASE WHEN ok AND g.bytes <> '-' THEN TRY_CAST(g.bytes AS BIGINT) END AS bytes,
    CASE WHEN ok AND g.referrer <> '-' THEN g.referrer END AS referrer,
    CASE WHEN ok AND g.agent <> '-' THEN g.agent END AS agent,
    CASE WHEN ok THEN []::VARCHAR[] ELSE ['_grokparsefailure'] END AS tags
  FROM access_parsed
),
access_events AS (
  SELECT * FROM access_structured WHERE len(tags) = 0
),
access_geo AS (
  SELECT e.*, CASE WHEN r.ip_start IS NOT NULL THEN e.clientip END AS geo_ip,
    r.country_name, r.city_name, r.lat, r.lon
  FROM (SELECT *,
          CASE WHEN regexp_matches(clientip, '^\d{{1,3}}\.\d{{1,3}}\.\d{{1,3}}\.\d{{1,3}}$')
                AND list_max(list_transform(string_split(clientip, '.'), lambda x: TRY_CAST(x AS INTEGER))) <= 255
               THEN list_reduce(list_transform(string_split(clientip, '.'), lambda x: TRY_CAST(x AS BIGINT)),
                                lambda a, b: a * 256 + b) END AS ipnum
        FROM access_events) e
  LEFT JOIN geo_ranges r ON e.ipnum BETWEEN r.ip_start AND r.ip_end
)
"""

SYSLOG_PARSED = rf"""
syslog_raw AS (
  SELECT line_id, message, shipped_at, rtrim(message, ' ' || chr(13)) AS t FROM syslog_lines
),
syslog_match AS (
  SELECT *,
    regexp_matches(t, '(?s)^({_MONTHS}) +(0?[1-9]|[12][0-9]|3[01]) (\d{{2}}):(\d{{2}}):(\d{{2}}) ([^ ]+) ([^\s\[:]+)(?:\[(\d+)\])?:(?: (.*))?$') AS m,
    regexp_extract(t, '(?s)^({_MONTHS}) +(0?[1-9]|[12][0-9]|3[01]) (\d{{2}}):(\d{{2}}):(\d{{2}}) ([^ ]+) ([^\s\[:]+)(?:\[(\d+)\])?:(?: (.*))?$',
      ['mon', 'day', 'hh', 'mi', 'ss', 'host', 'prog', 'pid', 'rest']) AS g
  FROM syslog_raw
),
syslog_typed AS (
  SELECT *, CASE WHEN m THEN try_strptime('2024 ' || g.mon || ' ' || g.day || ' ' || g.hh || ':' || g.mi || ':' || g.ss,
                                          '%Y %b %d %H:%M:%S') END AS ts
  FROM syslog_match
),
syslog_structured AS (
  SELECT line_id, shipped_at,
    (m AND ts IS NOT NULL) AS ok,
    CASE WHEN m AND ts IS NOT NULL THEN ts END AS event_time,
    CASE WHEN m AND ts IS NOT NULL THEN g.host END AS logsource,
    CASE WHEN m AND ts IS NOT NULL THEN g.prog END AS program,
    CASE WHEN m AND ts IS NOT NULL AND g.pid <> '' THEN TRY_CAST(g.pid AS INTEGER) END AS pid,
    CASE WHEN m AND ts IS NOT NULL THEN g.rest ELSE message END AS message,
    CASE WHEN m AND ts IS NOT NULL THEN []::VARCHAR[] ELSE ['_grokparsefailure'] END AS tags
  FROM syslog_typed
),
syslog_events AS (
  SELECT * FROM syslog_structured WHERE ok
)
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip() for c in ctes) + "\n"


STRUCTURE_ACCESS_LOG_SQL = _with(ACCESS_PARSED) + """
SELECT line_id, message, clientip, ident, auth, event_time, verb, request, httpversion,
       response, bytes, referrer, agent, tags
FROM access_structured
"""

TOTAL_VISITORS_SQL = _with(ACCESS_PARSED) + "SELECT count(*) AS hits FROM access_events"

UNIQUE_VISITORS_SQL = _with(ACCESS_PARSED) + "SELECT count(DISTINCT geo_ip) AS visitors FROM access_geo"

ENRICH_GEO_SQL = _with(ACCESS_PARSED) + """
SELECT line_id, clientip, geo_ip, country_name, city_name, lat, lon FROM access_geo
"""

HITS_BY_CITY_SQL = _with(ACCESS_PARSED) + """
SELECT city, hits, CAST(row_number() OVER (ORDER BY hits DESC, city COLLATE "binary") AS INTEGER) AS rank
FROM (SELECT city_name AS city, count(*) AS hits FROM access_geo WHERE city_name IS NOT NULL GROUP BY 1)
QUALIFY rank <= 10
"""

UNIQUE_VISITS_BY_CITY_SQL = _with(ACCESS_PARSED) + """
SELECT city, visitors, CAST(row_number() OVER (ORDER BY visitors DESC, city COLLATE "binary") AS INTEGER) AS rank
FROM (SELECT city_name AS city, count(DISTINCT clientip) AS visitors FROM access_geo
      WHERE city_name IS NOT NULL GROUP BY 1)
QUALIFY rank <= 10
"""

NON_200_OVER_TIME_SQL = _with(ACCESS_PARSED) + """
SELECT bucket, response, hits FROM (
  SELECT CAST(event_time AS DATE) AS bucket, response, count(*) AS hits
  FROM access_events WHERE response IS DISTINCT FROM 200 AND response IS NOT NULL GROUP BY 1, 2)
QUALIFY row_number() OVER (PARTITION BY bucket ORDER BY hits DESC, response) <= 5
"""

TOP_REQUESTS_SQL = _with(ACCESS_PARSED) + """
SELECT request, hits, bytes, CAST(row_number() OVER (ORDER BY hits DESC, request COLLATE "binary") AS INTEGER) AS rank
FROM (SELECT request, count(*) AS hits, coalesce(sum(bytes), 0) AS bytes FROM access_events
      WHERE request IS NOT NULL GROUP BY 1)
QUALIFY rank <= 20
"""

ERROR_PATHS_SQL = _with(ACCESS_PARSED) + """
SELECT status_class, request, hits FROM (
  SELECT CASE WHEN response < 500 THEN '4xx' ELSE '5xx' END AS status_class, request, count(*) AS hits
  FROM access_events WHERE response BETWEEN 400 AND 599 AND request IS NOT NULL GROUP BY 1, 2)
QUALIFY row_number() OVER (PARTITION BY status_class ORDER BY hits DESC, request COLLATE "binary") <= 10
"""

UNIQUE_VISITORS_PER_DAY_SQL = _with(ACCESS_PARSED) + """
SELECT CAST(event_time AS DATE) AS bucket, count(*) AS hits, count(DISTINCT clientip) AS visitors
FROM access_events GROUP BY 1
"""

BYTES_BY_COUNTRY_SQL = _with(ACCESS_PARSED) + """
SELECT country_name AS country, count(*) AS hits, coalesce(sum(bytes), 0) AS bytes
FROM access_geo GROUP BY 1
"""

TIME_RANGE_SQL = _with(ACCESS_PARSED) + """
SELECT line_id, event_time, response FROM access_events
WHERE event_time BETWEEN TIMESTAMP '2024-03-10 00:00:00' AND TIMESTAMP '2024-03-16 23:59:59.999999'
"""

STRUCTURE_SYSLOG_SQL = _with(SYSLOG_PARSED) + """
SELECT line_id, event_time, logsource, program, pid, message, tags FROM syslog_structured
"""

SYSLOG_TOP_PROGRAMS_SQL = _with(SYSLOG_PARSED) + """
SELECT program, lines, hosts, CAST(row_number() OVER (ORDER BY lines DESC, program COLLATE "binary") AS INTEGER) AS rank
FROM (SELECT program, count(*) AS lines, count(DISTINCT logsource) AS hosts FROM syslog_events
      WHERE program IS NOT NULL GROUP BY 1)
QUALIFY rank <= 10
"""

SYSLOG_OVER_TIME_SQL = _with(SYSLOG_PARSED) + """
SELECT logsource AS host, date_trunc('hour', event_time) AS bucket, count(*) AS lines
FROM syslog_events GROUP BY 1, 2
"""

ROUTE_EVENTS_SQL = _with(SYSLOG_PARSED) + """
SELECT line_id,
  CASE WHEN ok THEN 'syslog' ELSE 'parse_failures' END AS route,
  CASE WHEN ok THEN 'logstash-syslog-' || strftime(event_time, '%Y.%m.%d')
       ELSE 'logstash-parse-failures-' || strftime(timezone('UTC', shipped_at), '%Y.%m.%d') END AS index_name
FROM syslog_structured
"""

SUPPRESS_REPEATS_SQL = _with(SYSLOG_PARSED) + """
SELECT line_id, logsource, program, message, event_time, repeats FROM (
  SELECT *, count(*) OVER (PARTITION BY logsource, program, message) AS repeats,
         row_number() OVER (PARTITION BY logsource, program, message ORDER BY event_time, line_id) AS rn
  FROM syslog_events)
WHERE rn = 1
"""

READ_LINES_SQL = r"""
SELECT line_id, file_path, line_no, regexp_replace(message, '\r$', '') AS message
FROM app_lines
WHERE NOT regexp_matches(regexp_replace(message, '\r$', ''), '^[ \t]*$')
"""

READ_DATASETS_SQL = r"""
SELECT line_id, file_path,
  CASE WHEN regexp_matches(file_path, '^/var/log/elasticsearch/[^/]*/[^/]*_server\.json$') THEN 'elasticsearch.server'
       ELSE 'kibana.log' END AS dataset,
  message
FROM server_json_lines
WHERE regexp_matches(file_path, '^/var/log/elasticsearch/[^/]*/[^/]*_server\.json$')
   OR regexp_matches(file_path, '^/var/log/kibana/[^/]*/[^/]*\.json$')
"""

ASSEMBLE_MULTILINE_SQL = r"""
WITH l AS (
  SELECT line_id, file_path, line_no, regexp_replace(message, '\r$', '') AS message FROM app_lines
), s AS (
  SELECT *, max(CASE WHEN regexp_matches(message, '^\[\d{4}-\d{2}-\d{2}T') THEN line_no END)
              OVER (PARTITION BY file_path ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS start_no
  FROM l
)
SELECT arg_min(line_id, line_no) AS event_id, file_path, min(line_no) AS first_line_no,
       CAST(count(*) AS INTEGER) AS n_lines, string_agg(message, chr(10) ORDER BY line_no) AS message
FROM s GROUP BY file_path, start_no
"""

FOLD_STACK_TRACES_SQL = r"""
WITH l AS (
  SELECT line_id, file_path, line_no, regexp_replace(message, '\r$', '') AS message FROM app_lines
), s AS (
  SELECT *, max(CASE WHEN length(message) > 0 AND substr(message, 1, 1) NOT IN (' ', chr(9))
                     THEN line_no END)
              OVER (PARTITION BY file_path ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS start_no
  FROM l
)
SELECT arg_min(line_id, line_no) AS event_id, file_path,
       CAST(count(*) AS INTEGER) AS n_lines, string_agg(message, chr(10) ORDER BY line_no) AS message
FROM s GROUP BY file_path, start_no
"""

ACCESS_AGENT = """
access_ua AS (
  SELECT g.*,
    coalesce((SELECT r.value FROM agent_rules r
              WHERE r.attribute = 'device' AND g.agent IS NOT NULL AND g.agent <> ''
                AND regexp_matches(g.agent, r.pattern)
              ORDER BY r.priority LIMIT 1), 'Other') AS device,
    coalesce((SELECT r.value FROM agent_rules r
              WHERE r.attribute = 'os' AND g.agent IS NOT NULL AND g.agent <> ''
                AND regexp_matches(g.agent, r.pattern)
              ORDER BY r.priority LIMIT 1), 'Other') AS os
  FROM access_geo g
)
"""

ENRICH_USER_AGENT_SQL = _with(ACCESS_PARSED, ACCESS_AGENT) + """
SELECT line_id, agent, device, os FROM access_ua
"""

HITS_PER_2H_DENSE_SQL = _with(ACCESS_PARSED) + """
, sparse AS (
  SELECT floor(epoch_us(event_time) / 7200000000)::BIGINT AS k, count(*) AS hits,
         coalesce(sum(bytes), 0) AS bytes
  FROM access_events GROUP BY 1
), ks AS (
  SELECT unnest(range((SELECT min(k) FROM sparse), (SELECT max(k) FROM sparse) + 1)) AS k
)
SELECT make_timestamp(ks.k * 7200000000) AS bucket, coalesce(hits, 0) AS hits,
       coalesce(bytes, 0) AS bytes
FROM ks LEFT JOIN sparse USING (k)
"""

BYTES_OVER_TIME_SQL = _with(ACCESS_PARSED) + """
, span AS (
  SELECT (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 AS s FROM access_events
), widths AS (
  SELECT unnest([1, 5, 10, 30, 60, 300, 600, 1800, 3600, 10800, 43200, 86400, 604800, 2592000,
                 31536000]) AS w
), width AS (
  SELECT coalesce(min(w), 31536000)::BIGINT AS w FROM widths, span WHERE span.s / w <= 50
)
SELECT make_timestamp(floor(epoch_us(event_time) / (w * 1000000))::BIGINT * w * 1000000) AS bucket,
       w::BIGINT AS width_seconds, coalesce(sum(bytes), 0) AS bytes
FROM access_events, width GROUP BY 1, 2
"""

CRAWLER_SHARE_PER_DAY_SQL = _with(ACCESS_PARSED, ACCESS_AGENT) + """
SELECT CAST(event_time AS DATE) AS bucket, count(*) AS hits,
       count(*) FILTER (WHERE device = 'Spider') AS spider_hits,
       count(*) FILTER (WHERE device = 'Spider') / count(*) AS spider_share
FROM access_ua GROUP BY 1
"""

_NESTED = """
, kept AS (SELECT * FROM access_ua WHERE {drop} AND country_name IS NOT NULL),
parents AS (
  SELECT country_name, count(*) AS country_hits FROM kept GROUP BY 1
  ORDER BY country_hits DESC, country_name COLLATE "binary" LIMIT 5
)
SELECT country, country_hits, {child}, hits FROM (
  SELECT p.country_name AS country, p.country_hits, k.{child}, count(*) AS hits
  FROM kept k JOIN parents p USING (country_name) WHERE k.{child} IS NOT NULL
  GROUP BY 1, 2, 3)
QUALIFY row_number() OVER (PARTITION BY country ORDER BY hits DESC, {child} COLLATE "binary") <= 5
"""

TRAFFIC_BY_COUNTRY_DEVICE_SQL = _with(ACCESS_PARSED, ACCESS_AGENT) + _NESTED.format(
    drop="device IS DISTINCT FROM 'Other' AND device IS DISTINCT FROM 'Spider'", child="device")

TRAFFIC_BY_COUNTRY_OS_SQL = _with(ACCESS_PARSED, ACCESS_AGENT) + _NESTED.format(
    drop="os IS DISTINCT FROM 'Other'", child="os")

TOP_CLIENTS_SQL = _with(ACCESS_PARSED, ACCESS_AGENT) + """
, top AS (
  SELECT clientip, count(*) AS hits,
         CAST(row_number() OVER (ORDER BY count(*) DESC, clientip COLLATE "binary") AS INTEGER) AS rank
  FROM access_ua WHERE clientip IS NOT NULL GROUP BY 1 QUALIFY rank <= 10
), cty AS (
  SELECT clientip, country_name FROM (SELECT clientip, country_name, count(*) AS n FROM access_ua
    WHERE country_name IS NOT NULL GROUP BY 1, 2)
  QUALIFY row_number() OVER (PARTITION BY clientip ORDER BY n DESC, country_name COLLATE "binary") = 1
), dev AS (
  SELECT clientip, device FROM (SELECT clientip, device, count(*) AS n FROM access_ua
    WHERE device IS NOT NULL GROUP BY 1, 2)
  QUALIFY row_number() OVER (PARTITION BY clientip ORDER BY n DESC, device COLLATE "binary") = 1
)
SELECT top.clientip, hits, cty.country_name, dev.device, rank
FROM top LEFT JOIN cty USING (clientip) LEFT JOIN dev USING (clientip)
"""

SYSLOG_PROGRAMS_PER_HOST_SQL = _with(SYSLOG_PARSED) + """
, hosts AS (
  SELECT logsource, count(*) AS host_lines FROM syslog_events WHERE logsource IS NOT NULL
  GROUP BY 1 ORDER BY host_lines DESC, logsource COLLATE "binary" LIMIT 5
)
SELECT host, host_lines, program, lines FROM (
  SELECT h.logsource AS host, h.host_lines, e.program, count(*) AS lines
  FROM syslog_events e JOIN hosts h USING (logsource) WHERE e.program IS NOT NULL GROUP BY 1, 2, 3)
QUALIFY row_number() OVER (PARTITION BY host ORDER BY lines DESC, program COLLATE "binary") <= 5
"""

APP_PARSED = r"""
app_clean AS (
  SELECT line_id, file_path, line_no, shipped_at, regexp_replace(message, '\r$', '') AS message FROM app_lines
),
app_owned AS (
  SELECT *, max(CASE WHEN regexp_matches(message, '^\[\d{4}-\d{2}-\d{2}T') THEN line_no END)
              OVER (PARTITION BY file_path ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS start_no
  FROM app_clean
),
app_folded AS (
  SELECT arg_min(line_id, line_no) AS event_id, file_path, arg_min(shipped_at, line_no) AS shipped_at,
         CAST(count(*) AS INTEGER) AS n_lines, string_agg(message, chr(10) ORDER BY line_no) AS text
  FROM app_owned GROUP BY file_path, start_no
),
app_match AS (
  SELECT *,
    regexp_matches(text, '(?s)^\[(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:,\d{3}|\.\d{3}[+-]\d{2}:\d{2}))\]\[([^\]\n]*)\]\[([^\]\n]*)\] (.*)$') AS m,
    regexp_extract(text, '(?s)^\[(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:,\d{3}|\.\d{3}[+-]\d{2}:\d{2}))\]\[([^\]\n]*)\]\[([^\]\n]*)\] (.*)$',
      ['ts', 'level', 'logger', 'rest']) AS g
  FROM app_folded
),
app_typed AS (
  SELECT *,
    CASE WHEN m THEN timezone('UTC', try_strptime(
      CASE WHEN contains(g.ts, ',') THEN replace(g.ts, ',', '.') || '+00:00' ELSE g.ts END,
      '%Y-%m-%dT%H:%M:%S.%g%z')) END AS ts,
    starts_with(g.rest, '[') AND regexp_matches(g.rest, '(?s)^\[([^\]\n]*)\] ?(.*)$') AS has_node
  FROM app_match
),
app_structured AS (
  SELECT event_id, file_path, shipped_at, n_lines, (m AND ts IS NOT NULL) AS ok,
    CASE WHEN m AND ts IS NOT NULL THEN ts END AS event_time,
    CASE WHEN m AND ts IS NOT NULL THEN trim(g.level) END AS level,
    CASE WHEN m AND ts IS NOT NULL THEN trim(g.logger) END AS logger,
    CASE WHEN m AND ts IS NOT NULL AND has_node THEN regexp_extract(g.rest, '(?s)^\[([^\]\n]*)\] ?(.*)$', 1) END AS node,
    CASE WHEN m AND ts IS NOT NULL AND has_node THEN regexp_extract(g.rest, '(?s)^\[([^\]\n]*)\] ?(.*)$', 2)
         WHEN m AND ts IS NOT NULL THEN g.rest ELSE text END AS message,
    CASE WHEN m AND ts IS NOT NULL THEN []::VARCHAR[] ELSE ['_grokparsefailure'] END AS tags
  FROM app_typed
),
app_events AS (SELECT * FROM app_structured WHERE ok)
"""

STRUCTURE_APP_LOG_SQL = _with(APP_PARSED) + """
SELECT event_id, event_time, level, logger, node, message, n_lines, tags FROM app_structured
"""

APP_LEVELS_OVER_TIME_SQL = _with(APP_PARSED) + """
SELECT CAST(event_time AS DATE) AS bucket, upper(level) AS level, count(*) AS events,
       sum(n_lines)::BIGINT AS lines
FROM app_events GROUP BY 1, 2
"""

TOP_WARNING_LOGGERS_SQL = _with(APP_PARSED) + """
SELECT logger, events, errors,
       CAST(row_number() OVER (ORDER BY events DESC, logger COLLATE "binary") AS INTEGER) AS rank
FROM (SELECT logger, count(*) AS events,
             count(*) FILTER (WHERE upper(level) IN ('ERROR', 'FATAL')) AS errors
      FROM app_events WHERE upper(level) IN ('WARN', 'ERROR', 'FATAL') AND logger IS NOT NULL
      GROUP BY 1)
QUALIFY rank <= 10
"""

EXCEPTION_TYPES_SQL = _with(APP_PARSED) + """
SELECT logger, exception, count(*) AS events, max(event_time) AS last_seen FROM (
  SELECT logger, event_time,
    CASE WHEN starts_with(l2, ' ') OR starts_with(l2, chr(9)) THEN l2
         ELSE split_part(l2, ': ', 1) END AS exception
  FROM (SELECT *, split_part(message, chr(10), 2) AS l2 FROM app_events
        WHERE contains(message, chr(10))))
GROUP BY 1, 2
"""

FILTER_SEVERITY_SQL = _with(APP_PARSED) + """
, ranked AS (
  SELECT event_id, logger, level,
    CASE WHEN logger = 'elasticsearch' OR starts_with(logger, 'elasticsearch.') THEN 'WARN'
         WHEN logger = 'plugins' OR starts_with(logger, 'plugins.') THEN 'INFO'
         ELSE 'INFO' END AS threshold,
    list_position(['TRACE', 'DEBUG', 'INFO', 'WARN', 'ERROR', 'FATAL'], upper(trim(level))) AS lvl
  FROM app_events
)
SELECT event_id, logger, level, threshold FROM ranked
WHERE lvl IS NULL OR lvl >= list_position(['TRACE', 'DEBUG', 'INFO', 'WARN', 'ERROR', 'FATAL'], threshold)
"""

PARSE_FAILURE_REPORT_SQL = _with(ACCESS_PARSED, SYSLOG_PARSED, APP_PARSED) + """
, rows AS (
  SELECT 'access' AS source, shipped_at, len(tags) > 0 AS failed FROM access_structured
  UNION ALL SELECT 'syslog', shipped_at, NOT ok FROM syslog_structured
  UNION ALL SELECT 'app', shipped_at, NOT ok FROM app_structured
  UNION ALL SELECT 'server', shipped_at,
    NOT coalesce(json_valid(message) AND starts_with(ltrim(message), '{'), false) FROM server_json_lines
)
SELECT source, CAST(timezone('UTC', shipped_at) AS DATE) AS day, count(*) AS total,
       count(*) FILTER (WHERE failed) AS failed, count(*) FILTER (WHERE failed) / count(*) AS failed_share
FROM rows GROUP BY 1, 2
"""

ACCESS_ROUTED = """
access_all_geo AS (
  SELECT a.*, e.country_name, e.city_name, e.device, e.os
  FROM access_structured a LEFT JOIN access_ua e USING (line_id)
)
"""

INGEST_ACCESS_LOGS_SQL = _with(ACCESS_PARSED, ACCESS_AGENT, ACCESS_ROUTED) + """
SELECT line_id, CASE WHEN len(tags) = 0 THEN 'events' ELSE 'failures' END AS route,
       CAST(event_time AS DATE) AS event_date, clientip, event_time, response, bytes,
       country_name, city_name, device, os
FROM access_all_geo
"""

STREAM_ACCESS_LOGS_SQL = _with(ACCESS_PARSED, ACCESS_AGENT, ACCESS_ROUTED) + """
SELECT line_id, CASE WHEN len(tags) = 0 THEN 'events' ELSE 'failures' END AS route,
       CAST(event_time AS DATE) AS event_date, response, bytes, country_name, device
FROM access_all_geo
"""

_SYSLOG_INDEX = """CASE WHEN ok THEN 'logstash-syslog-' || strftime(event_time, '%Y.%m.%d')
       ELSE 'logstash-parse-failures-' || strftime(timezone('UTC', shipped_at), '%Y.%m.%d') END"""

INGEST_SYSLOG_SQL = _with(SYSLOG_PARSED) + f"""
SELECT line_id, {_SYSLOG_INDEX} AS index_name, event_time, logsource, program, pid, message, tags
FROM syslog_structured
"""

STREAM_SYSLOG_SQL = _with(SYSLOG_PARSED) + f"""
SELECT line_id, {_SYSLOG_INDEX} AS index_name, event_time, program, message FROM syslog_structured
"""

WRITE_INDEX_SQL = _with(SYSLOG_PARSED) + """
SELECT line_id, CAST(event_time AS DATE) AS event_date, event_time, logsource, program, pid, message
FROM syslog_events
"""

INGEST_APP_LOGS_SQL = _with(APP_PARSED) + """
SELECT event_id, CASE WHEN ok THEN 'events' ELSE 'failures' END AS route, file_path,
       CAST(event_time AS DATE) AS event_date, event_time, level, logger, node, n_lines, message
FROM app_structured
"""

STREAM_APP_LOGS_SQL = _with(APP_PARSED) + """
SELECT event_id, CASE WHEN ok THEN 'events' ELSE 'failures' END AS route,
       CAST(event_time AS DATE) AS event_date, level, logger, n_lines
FROM app_structured
"""

REINDEX_ROTATED_LOGS_SQL = _with(APP_PARSED) + r"""
SELECT event_id, file_path,
  CASE WHEN regexp_matches(regexp_extract(file_path, '([^/]*)$', 1), '^(.*)-(\d{4}-\d{2}-\d{2})-(\d+)\.log\.gz$')
       THEN try_strptime(regexp_extract(regexp_extract(file_path, '([^/]*)$', 1), '^(.*)-(\d{4}-\d{2}-\d{2})-(\d+)\.log\.gz$', 2), '%Y-%m-%d')::DATE END AS file_day,
  CASE WHEN regexp_matches(regexp_extract(file_path, '([^/]*)$', 1), '^(.*)-(\d{4}-\d{2}-\d{2})-(\d+)\.log\.gz$')
       THEN TRY_CAST(regexp_extract(regexp_extract(file_path, '([^/]*)$', 1), '^(.*)-(\d{4}-\d{2}-\d{2})-(\d+)\.log\.gz$', 3) AS INTEGER) END AS file_seq,
  NOT regexp_matches(regexp_extract(file_path, '([^/]*)$', 1), '^(.*)-(\d{4}-\d{2}-\d{2})-(\d+)\.log\.gz$')
    AND regexp_matches(regexp_extract(file_path, '([^/]*)$', 1), '^(.*)\.log$') AS is_live,
  CAST(event_time AS DATE) AS event_date
FROM app_structured
"""

ARCHIVE_DAILY_SQL = _with(APP_PARSED) + """
SELECT event_id, CAST(event_time AS DATE) AS archive_day, event_time, level, logger, node, message
FROM app_structured
"""

UNION_SOURCES_SQL = _with(ACCESS_PARSED, SYSLOG_PARSED, APP_PARSED) + """
SELECT 'access' AS source, line_id AS id, event_time, message, tags, clientip, response,
       NULL::VARCHAR AS logsource, NULL::VARCHAR AS program, NULL::VARCHAR AS level, NULL::VARCHAR AS logger
FROM access_structured
UNION ALL
SELECT 'syslog', line_id, event_time, message, tags, NULL, NULL, logsource, program, NULL, NULL
FROM syslog_structured
UNION ALL
SELECT 'app', event_id, event_time, message, tags, NULL, NULL, NULL, NULL, level, logger
FROM app_structured
"""


def _geohash_sql(precision: int) -> str:
    """Geohash of (lat, lon) as a DuckDB expression: cell indices by scaling, then bits
    interleaved longitude first and read five at a time."""
    bits = 5 * precision
    lon_bits, lat_bits = (bits + 1) // 2, bits // 2
    lon_idx = f"least(floor((lon + 180) / 360 * {2 ** lon_bits})::BIGINT, {2 ** lon_bits - 1})"
    lat_idx = f"least(floor((lat + 90) / 180 * {2 ** lat_bits})::BIGINT, {2 ** lat_bits - 1})"
    terms = []
    for i in range(bits):
        src, width = (lon_idx, lon_bits) if i % 2 == 0 else (lat_idx, lat_bits)
        terms.append(f"((((({src}) >> {width - 1 - i // 2}) & 1)) << {bits - 1 - i})")
    # All bit operators share one precedence level here, so every term is parenthesised.
    code = " | ".join(terms)
    chars = [f"substr('0123456789bcdefghjkmnpqrstuvwxyz', ((({code}) >> {5 * (precision - 1 - j)}) & 31)::INTEGER + 1, 1)"
             for j in range(precision)]
    return " || ".join(chars)


TRAFFIC_BY_LOCATION_SQL = _with(ACCESS_PARSED) + f"""
SELECT {_geohash_sql(2)} AS geohash, count(*) AS hits
FROM access_geo WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1
"""

TRAFFIC_BY_GEOHASH5_SQL = _with(ACCESS_PARSED) + f"""
SELECT {_geohash_sql(5)} AS geohash, count(*) AS hits
FROM access_geo WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1
"""

# Server-log lines with their top-level keys and values in written order, so
# that the last of duplicate keys can be picked (DuckDB's own lookup keeps the first).
SERVER_KEYS = """
server_obj AS (
  SELECT line_id, dataset, namespace, message,
    coalesce(json_valid(message) AND starts_with(ltrim(message), '{'), false) AS obj
  FROM server_json_lines
),
server_kv AS (
  SELECT *, CASE WHEN obj THEN json_keys(message) END AS ks,
            CASE WHEN obj THEN json_extract(message, '$.*') END AS vs
  FROM server_obj
),
server_last AS (
  SELECT *,
    list_filter(range(1, len(ks) + 1), lambda i: ks[i] = 'message') AS i_message,
    list_filter(range(1, len(ks) + 1), lambda i: ks[i] = 'error.message') AS i_error_message,
    list_filter(range(1, len(ks) + 1), lambda i: ks[i] = 'error') AS i_error,
    list_filter(range(1, len(ks) + 1), lambda i: ks[i] = 'error.stack_trace') AS i_stack_trace,
    list_filter(range(1, len(ks) + 1), lambda i: ks[i] = 'cluster.name') AS i_cluster_name,
    list_filter(range(1, len(ks) + 1), lambda i: ks[i] = 'cluster.uuid') AS i_cluster_uuid,
    list_filter(range(1, len(ks) + 1), lambda i: ks[i] = 'cluster') AS i_cluster,
    list_filter(range(1, len(ks) + 1), lambda i: ks[i] = 'node.name') AS i_node_name,
    list_filter(range(1, len(ks) + 1), lambda i: ks[i] = 'node') AS i_node,
    list_filter(range(1, len(ks) + 1), lambda i: ks[i] = 'log.level') AS i_log_level,
    list_filter(range(1, len(ks) + 1), lambda i: ks[i] = 'log') AS i_log,
    list_filter(range(1, len(ks) + 1), lambda i: ks[i] = 'event.dataset') AS i_event_dataset,
    list_filter(range(1, len(ks) + 1), lambda i: ks[i] = 'event') AS i_event
  FROM server_kv
)
"""

DECODE_JSON_SQL = _with(SERVER_KEYS) + """
SELECT line_id, obj AS is_object,
  CASE WHEN obj THEN (CASE WHEN len(i_message) > 0 THEN vs[i_message[-1]] ->> '$' END)
       ELSE message END AS message,
  CASE WHEN obj THEN len(list_distinct(ks)) END::INTEGER AS key_count,
  CASE WHEN NOT obj THEN 'Error while parsing JSON'
       ELSE coalesce(CASE WHEN len(i_error_message) > 0 THEN vs[i_error_message[-1]] ->> '$' END,
                     CASE WHEN len(i_error) > 0 THEN vs[i_error[-1]] ->> '$.message' END) END AS error_message
FROM server_last
"""

EXPAND_DOTS_SQL = _with(SERVER_KEYS) + """
SELECT line_id,
  coalesce(CASE WHEN len(i_cluster_name) > 0 THEN vs[i_cluster_name[-1]] ->> '$' END,
           CASE WHEN len(i_cluster) > 0 THEN vs[i_cluster[-1]] ->> '$.name' END) AS cluster_name,
  coalesce(CASE WHEN len(i_cluster_uuid) > 0 THEN vs[i_cluster_uuid[-1]] ->> '$' END,
           CASE WHEN len(i_cluster) > 0 THEN vs[i_cluster[-1]] ->> '$.uuid' END) AS cluster_uuid,
  coalesce(CASE WHEN len(i_node_name) > 0 THEN vs[i_node_name[-1]] ->> '$' END,
           CASE WHEN len(i_node) > 0 THEN vs[i_node[-1]] ->> '$.name' END) AS node_name,
  coalesce(CASE WHEN len(i_log_level) > 0 THEN vs[i_log_level[-1]] ->> '$' END,
           CASE WHEN len(i_log) > 0 THEN vs[i_log[-1]] ->> '$.level' END) AS log_level,
  coalesce(CASE WHEN len(i_event_dataset) > 0 THEN vs[i_event_dataset[-1]] ->> '$' END,
           CASE WHEN len(i_event) > 0 THEN vs[i_event[-1]] ->> '$.dataset' END) AS event_dataset
FROM server_last WHERE obj
"""

JOIN_STACK_TRACE_SQL = _with(SERVER_KEYS) + """
, traces AS (
  SELECT line_id,
    coalesce(CASE WHEN len(i_stack_trace) > 0 THEN json_extract(vs[i_stack_trace[-1]], '$') END,
             CASE WHEN len(i_error) > 0 THEN json_extract(vs[i_error[-1]], '$.stack_trace') END) AS v
  FROM server_last WHERE obj
), joined AS (
  SELECT line_id,
    CASE WHEN json_type(v) = 'ARRAY' THEN array_to_string(json_extract_string(v, '$[*]'), chr(10))
         WHEN json_type(v) = 'NULL' THEN NULL
         ELSE json_extract_string(v, '$') END AS stack_trace
  FROM traces WHERE v IS NOT NULL
)
SELECT line_id, stack_trace, len(string_split(stack_trace, chr(10)))::INTEGER AS n_frames
FROM joined WHERE stack_trace IS NOT NULL
"""


def _last(key: str) -> str:
    """JSON value of the last top-level ``key`` (NULL when absent)."""
    return f"vs[list_filter(range(1, len(ks) + 1), lambda i: ks[i] = '{key}')[-1]]"


def _text(dotted: str, *nested: str) -> str:
    """Text of the dotted key, else of the nested spelling (last duplicates win at the top)."""
    first = f"json_extract_string({_last(dotted)}, '$')"
    if not nested:
        return first
    path = "$." + ".".join(nested[1:])
    return f"coalesce({first}, json_extract_string({_last(nested[0])}, '{path}'))"


_GC_OVER = r"\[gc\]\[([+-]?\d+(?:\.\d+)?)\] overhead, spent \[([+-]?\d+(?:\.\d+)?)(.*?)\] collecting in the last \[([+-]?\d+(?:\.\d+)?)(.*?)\]"
_GC_YOUNG = r"(?s)\[gc\]\[young\]\[([+-]?\d+(?:\.\d+)?)\]\[([+-]?\d+(?:\.\d+)?)\]\s*(.*)"
_INDEX = r"^\[([a-zA-Z0-9_.-]*)(?:\]|/([^\]]*)\])"

SERVER_NORMALIZED = f"""
server_fields AS (
  SELECT line_id, namespace, obj, message AS raw,
    coalesce(CASE WHEN obj THEN {_text("event.dataset", "event", "dataset")} END, dataset) AS ds,
    CASE WHEN obj THEN {_text("message")} ELSE message END AS msg0,
    CASE WHEN obj THEN {_text("@timestamp")} END AS ts_text,
    CASE WHEN NOT obj THEN 'Error while parsing JSON'
         ELSE {_text("error.message", "error", "message")} END AS json_err,
    CASE WHEN obj THEN coalesce({_last("error.stack_trace")}, json_extract({_last("error")}, '$.stack_trace')) END AS trace,
    CASE WHEN obj THEN coalesce(nullif({_text("level")}, ''), {_text("log.level", "log", "level")}) END AS log_level,
    CASE WHEN obj THEN coalesce(nullif({_text("cluster.name", "cluster", "name")}, ''),
      {_text("elasticsearch.cluster.name", "elasticsearch", "cluster", "name")}) END AS cluster_name,
    CASE WHEN obj THEN coalesce(nullif({_text("cluster.uuid", "cluster", "uuid")}, ''),
      {_text("elasticsearch.cluster.uuid", "elasticsearch", "cluster", "uuid")}) END AS cluster_uuid,
    CASE WHEN obj THEN coalesce(nullif({_text("node.name", "node", "name")}, ''),
      {_text("elasticsearch.node.name", "elasticsearch", "node", "name")}) END AS node_name,
    CASE WHEN obj THEN coalesce(nullif({_text("node.id", "node", "id")}, ''),
      {_text("elasticsearch.node.id", "elasticsearch", "node", "id")}) END AS node_id,
    CASE WHEN obj THEN coalesce(nullif({_text("component")}, ''),
      {_text("elasticsearch.component", "elasticsearch", "component")}) END AS component,
    CASE WHEN obj THEN {_text("elasticsearch.index.name", "elasticsearch", "index", "name")} END AS es_index_name,
    CASE WHEN obj THEN {_text("elasticsearch.index.id", "elasticsearch", "index", "id")} END AS es_index_id
  FROM server_kv
),
server_gc AS (
  SELECT *,
    coalesce(regexp_matches(msg0, '{_GC_OVER}'), false) AS is_over,
    NOT coalesce(regexp_matches(msg0, '{_GC_OVER}'), false)
      AND coalesce(regexp_matches(msg0, '{_GC_YOUNG}'), false) AS is_young,
    coalesce(regexp_matches(msg0, '{_INDEX}'), false) AS has_ref
  FROM server_fields WHERE ds IS NULL OR ds = 'elasticsearch.server'
),
server_normalized AS (
  SELECT line_id, namespace, ds IS NULL AS failed,
    CASE WHEN ds IS NOT NULL AND regexp_matches(trim(ts_text), '^\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}')
         THEN timezone('UTC', TRY_CAST(trim(ts_text) AS TIMESTAMPTZ)) END AS event_time,
    CASE WHEN ds IS NOT NULL AND is_young THEN regexp_extract(msg0, '{_GC_YOUNG}', 3) ELSE msg0 END AS message,
    ds AS dataset,
    CASE WHEN ds IS NOT NULL THEN 'elasticsearch' END AS service_type,
    CASE WHEN ds IS NOT NULL THEN log_level END AS log_level,
    CASE WHEN ds IS NULL THEN coalesce(nullif(json_err, ''),
           'cannot evaluate the dataset condition: the event has no event.dataset')
         ELSE json_err END AS error_message,
    CASE WHEN ds IS NOT NULL THEN
      CASE WHEN json_type(trace) = 'ARRAY' THEN array_to_string(json_extract_string(trace, '$[*]'), chr(10))
           WHEN json_type(trace) = 'NULL' THEN NULL ELSE json_extract_string(trace, '$') END END AS stack_trace,
    CASE WHEN ds IS NOT NULL THEN cluster_name END AS cluster_name,
    CASE WHEN ds IS NOT NULL THEN cluster_uuid END AS cluster_uuid,
    CASE WHEN ds IS NOT NULL THEN node_name END AS node_name,
    CASE WHEN ds IS NOT NULL THEN node_id END AS node_id,
    CASE WHEN ds IS NOT NULL THEN component END AS component,
    CASE WHEN ds IS NOT NULL THEN coalesce(es_index_name,
      CASE WHEN NOT is_over AND NOT is_young AND has_ref THEN nullif(regexp_extract(msg0, '{_INDEX}', 1), '') END) END AS index_name,
    CASE WHEN ds IS NOT NULL THEN coalesce(es_index_id,
      CASE WHEN NOT is_over AND NOT is_young AND has_ref THEN nullif(regexp_extract(msg0, '{_INDEX}', 2), '') END) END AS index_id,
    CASE WHEN ds IS NOT NULL AND is_over THEN regexp_extract(msg0, '{_GC_OVER}', 1) END AS gc_overhead_seq,
    CASE WHEN ds IS NOT NULL AND is_over THEN TRY_CAST(regexp_extract(msg0, '{_GC_OVER}', 2) AS DOUBLE) END AS gc_collection_time,
    CASE WHEN ds IS NOT NULL AND is_over THEN regexp_extract(msg0, '{_GC_OVER}', 3) END AS gc_collection_unit,
    CASE WHEN ds IS NOT NULL AND is_over THEN TRY_CAST(regexp_extract(msg0, '{_GC_OVER}', 4) AS DOUBLE) END AS gc_observation_time,
    CASE WHEN ds IS NOT NULL AND is_over THEN regexp_extract(msg0, '{_GC_OVER}', 5) END AS gc_observation_unit,
    CASE WHEN ds IS NOT NULL AND is_young THEN regexp_extract(msg0, '{_GC_YOUNG}', 1) END AS gc_young_one,
    CASE WHEN ds IS NOT NULL AND is_young THEN regexp_extract(msg0, '{_GC_YOUNG}', 2) END AS gc_young_two
  FROM server_gc
)
"""

NORMALIZE_SERVER_LOG_SQL = _with(SERVER_KEYS, SERVER_NORMALIZED) + """
SELECT line_id, event_time, message, dataset, service_type, log_level, error_message, stack_trace,
       cluster_name, cluster_uuid, node_name, node_id, component, index_name, index_id,
       gc_overhead_seq, gc_collection_time, gc_collection_unit, gc_observation_time,
       gc_observation_unit, gc_young_one, gc_young_two
FROM server_normalized
"""

EXTRACT_GC_SQL = _with(SERVER_KEYS, SERVER_NORMALIZED) + """
SELECT line_id, CASE WHEN gc_overhead_seq IS NOT NULL THEN 'overhead' ELSE 'young' END AS gc_kind,
       gc_overhead_seq AS overhead_seq, gc_collection_time AS collection_time,
       gc_collection_unit AS collection_unit, gc_observation_time AS observation_time,
       gc_observation_unit AS observation_unit, gc_young_one AS young_one, gc_young_two AS young_two,
       message
FROM server_normalized
WHERE NOT failed AND (gc_overhead_seq IS NOT NULL OR gc_young_one IS NOT NULL)
"""

EXTRACT_INDEX_REF_SQL = _with(SERVER_KEYS, SERVER_NORMALIZED) + """
SELECT line_id, index_name, index_id FROM server_normalized
WHERE gc_overhead_seq IS NULL AND gc_young_one IS NULL
"""

GC_OVERHEAD_BY_NODE_SQL = _with(SERVER_KEYS, SERVER_NORMALIZED) + """
SELECT node_name, CAST(event_time AS DATE) AS day, count(*) AS reports,
       sum(ms) AS total_ms, max(ms) AS max_ms
FROM (SELECT *, CASE gc_collection_unit WHEN 'ms' THEN gc_collection_time
                                        WHEN 's' THEN gc_collection_time * 1000 END AS ms
      FROM server_normalized WHERE NOT failed AND gc_overhead_seq IS NOT NULL)
GROUP BY 1, 2
"""

SERVER_ERRORS_BY_COMPONENT_SQL = _with(SERVER_KEYS, SERVER_NORMALIZED) + """
SELECT day, component, events FROM (
  SELECT CAST(event_time AS DATE) AS day, component, count(*) AS events
  FROM server_normalized WHERE NOT failed AND log_level = 'ERROR' AND component IS NOT NULL
  GROUP BY 1, 2)
QUALIFY row_number() OVER (PARTITION BY day ORDER BY events DESC, component COLLATE "binary") <= 5
"""

INDEX_ACTIVITY_SQL = _with(SERVER_KEYS, SERVER_NORMALIZED) + """
SELECT index_name, count(*) AS events, count(DISTINCT node_name) AS nodes,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM server_normalized WHERE NOT failed AND index_name IS NOT NULL GROUP BY 1
"""

# Only lines of the enabled server dataset's files, labelled with that dataset.
SERVER_COLLECTED = r"""
server_collected AS (
  SELECT line_id, file_path, line_no, 'elasticsearch.server' AS dataset, namespace, shipped_at, message
  FROM server_json_lines
  WHERE regexp_matches(file_path, '^/var/log/elasticsearch/[^/]*/[^/]*_server\.json$')
)
"""

INGEST_SERVER_LOGS_SQL = _with(SERVER_COLLECTED, SERVER_KEYS.replace("FROM server_json_lines", "FROM server_collected"),
                               SERVER_NORMALIZED) + """
SELECT line_id, 'logs-elasticsearch.server-' || namespace AS index_name,
       CAST(event_time AS DATE) AS event_date, event_time, message, log_level, component,
       cluster_name, node_name, index_name AS index_name_ref, error_message
FROM server_normalized
"""

STREAM_SERVER_LOGS_SQL = _with(SERVER_COLLECTED, SERVER_KEYS.replace("FROM server_json_lines", "FROM server_collected"),
                               SERVER_NORMALIZED) + """
SELECT line_id, 'logs-elasticsearch.server-' || namespace AS index_name, event_time, message,
       log_level, error_message
FROM server_normalized
"""

VISITOR_SESSIONS_SQL = _with(ACCESS_PARSED) + """
, marked AS (
  SELECT *, CASE WHEN event_time - lag(event_time) OVER (PARTITION BY clientip, agent ORDER BY event_time, line_id)
                      <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM access_events
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY clientip, agent ORDER BY event_time, line_id ROWS UNBOUNDED PRECEDING) AS visit
  FROM marked
)
SELECT clientip, agent, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS hits,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes,
       first(request ORDER BY event_time, line_id) AS entry_request,
       last(request ORDER BY event_time, line_id) AS exit_request
FROM numbered GROUP BY clientip, agent, visit
"""

SLOW_REQUESTS_SQL = _with(ACCESS_PARSED) + """
, requests AS (
  SELECT *, split_part(request, '?', 1) AS path FROM access_events WHERE request IS NOT NULL AND bytes IS NOT NULL
),
ranked AS (
  SELECT path, bytes, row_number() OVER (PARTITION BY path ORDER BY bytes) AS place, count(*) OVER (PARTITION BY path) AS n
  FROM requests
),
limits AS (
  SELECT path, min(bytes) AS p99_bytes FROM ranked WHERE 100 * place >= 99 * n GROUP BY path
)
SELECT line_id, path, p99_bytes, bytes, event_time, clientip, request, response
FROM requests JOIN limits USING (path) WHERE bytes > p99_bytes
"""

SSH_LOGINS_BY_ADDRESS_SQL = _with(SYSLOG_PARSED) + r"""
, forms AS (
  SELECT *, CASE
      WHEN regexp_matches(message, '(?s)^Accepted [^ ]+ for .* from [^ ]+ port [0-9]') THEN '^Accepted [^ ]+ for '
      WHEN regexp_matches(message, '(?s)^Failed [^ ]+ for invalid user .* from [^ ]+ port [0-9]') THEN '^Failed [^ ]+ for invalid user '
      WHEN regexp_matches(message, '(?s)^Failed [^ ]+ for .* from [^ ]+ port [0-9]') THEN '^Failed [^ ]+ for '
      WHEN regexp_matches(message, '(?s)^Invalid user .* from [^ ]+ port [0-9]') THEN '^Invalid user ' END AS form
  FROM syslog_events WHERE program = 'sshd'
),
logins AS (
  SELECT form, logsource, event_time,
    regexp_extract(regexp_replace(message, form, ''), '(?s)^(.*) from ([^ ]+) port [0-9]', ['who', 'address']) AS g
  FROM forms WHERE form IS NOT NULL
)
SELECT g.address AS address, count(*) FILTER (form LIKE '^Accepted%') AS accepted,
       count(*) FILTER (form LIKE '^Failed%') AS failed, count(*) FILTER (form LIKE '^Invalid%') AS invalid_user,
       count(DISTINCT g.who) AS users, count(DISTINCT logsource) AS hosts,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM logins GROUP BY 1
"""

STREAM_ACCESS_HITS_BY_ROUTE_SQL = _with(ACCESS_PARSED) + """
SELECT date_trunc('minute', timezone('UTC', shipped_at)) AS minute,
       count(*) FILTER (len(tags) = 0) AS parsed, count(*) FILTER (len(tags) > 0) AS failed
FROM access_structured GROUP BY 1
"""

QUERIES: dict[str, str] = {
    "visitor_sessions": VISITOR_SESSIONS_SQL,
    "slow_requests": SLOW_REQUESTS_SQL,
    "structure_access_log": STRUCTURE_ACCESS_LOG_SQL,
    "total_visitors": TOTAL_VISITORS_SQL,
    "unique_visitors": UNIQUE_VISITORS_SQL,
    "enrich_geo": ENRICH_GEO_SQL,
    "hits_by_city": HITS_BY_CITY_SQL,
    "unique_visits_by_city": UNIQUE_VISITS_BY_CITY_SQL,
    "non_200_over_time": NON_200_OVER_TIME_SQL,
    "top_requests": TOP_REQUESTS_SQL,
    "error_paths": ERROR_PATHS_SQL,
    "unique_visitors_per_day": UNIQUE_VISITORS_PER_DAY_SQL,
    "bytes_by_country": BYTES_BY_COUNTRY_SQL,
    "time_range": TIME_RANGE_SQL,
    "route_events": ROUTE_EVENTS_SQL,
    "read_lines": READ_LINES_SQL,
    "enrich_user_agent": ENRICH_USER_AGENT_SQL,
    "hits_per_2h_dense": HITS_PER_2H_DENSE_SQL,
    "bytes_over_time": BYTES_OVER_TIME_SQL,
    "crawler_share_per_day": CRAWLER_SHARE_PER_DAY_SQL,
    "traffic_by_country_device": TRAFFIC_BY_COUNTRY_DEVICE_SQL,
    "traffic_by_country_os": TRAFFIC_BY_COUNTRY_OS_SQL,
    "top_clients": TOP_CLIENTS_SQL,
    "ingest_access_logs": INGEST_ACCESS_LOGS_SQL,
    "ingest_syslog": INGEST_SYSLOG_SQL,
    "write_index": WRITE_INDEX_SQL,
    "ingest_app_logs": INGEST_APP_LOGS_SQL,
    "reindex_rotated_logs": REINDEX_ROTATED_LOGS_SQL,
    "archive_daily": ARCHIVE_DAILY_SQL,
    "traffic_by_location": TRAFFIC_BY_LOCATION_SQL,
    "traffic_by_geohash5": TRAFFIC_BY_GEOHASH5_SQL,
    "ingest_server_logs": INGEST_SERVER_LOGS_SQL,
}
