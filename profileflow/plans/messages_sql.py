"""DuckDB statements of the per-message results, written independently of Spark.

Times are returned as UTC timestamps without a zone, as Spark returns them in a UTC session.

Each constant is a complete statement over a view named ``profile_messages``. It restates
the message rules from the raw columns with DuckDB's own JSON and time functions, so a
test that compares it with the Spark query checks the parse, not just the arithmetic.
The as-of date is 2024-06-30 throughout.
"""

# Shared steps: one row per seq, payload text, JSON object, the fields the rules read,
# the birth instant and the first reject reason that applies.
MESSAGE_FIELDS_SQL = r"""
WITH msg AS (
    SELECT seq, timezone('UTC', any_value(arrival_ts)) AS arrival_ts, any_value(value) AS value
    FROM profile_messages GROUP BY seq
),
dec AS (
    SELECT seq, arrival_ts, value,
           CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS txt
    FROM msg
),
obj AS (
    SELECT *,
           CASE WHEN txt IS NOT NULL AND coalesce(try(json_valid(txt)), false)
                     AND try(json_type(txt)) = 'OBJECT' THEN CAST(txt AS JSON) END AS j
    FROM dec
),
fld AS (
    SELECT *,
           j->>'email' AS email, j->>'phone' AS phone, j->>'cell' AS cell,
           j->>'gender' AS gender, j->>'nat' AS nat,
           j->'name'->>'first' AS first_name, j->'name'->>'last' AS last_name,
           CASE WHEN json_type(j->'location'->'street'->'number') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(j->'location'->'street'->>'number' AS INTEGER) END AS street_number,
           j->'location'->'street'->>'name' AS street_name,
           j->'location'->>'city' AS city, j->'location'->>'state' AS state,
           j->'location'->>'country' AS country, j->'location'->>'postcode' AS postcode,
           j->'dob'->>'date' AS dob_text,
           CASE WHEN json_type(j->'dob'->'age') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(j->'dob'->>'age' AS INTEGER) END AS stated_age,
           j->'registered'->>'date' AS registered_text
    FROM obj
),
ts AS (
    SELECT *,
           CASE WHEN regexp_full_match(dob_text,
                    '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}(Z|[+-][0-9]{2}:[0-9]{2})')
                THEN try_strptime(substr(dob_text, 1, 23), '%Y-%m-%dT%H:%M:%S.%g')
                     - CASE WHEN substr(dob_text, 24, 1) = 'Z' THEN INTERVAL 0 MINUTE
                            ELSE (CASE WHEN substr(dob_text, 24, 1) = '-' THEN -1 ELSE 1 END)
                                 * (CAST(substr(dob_text, 25, 2) AS INTEGER) * INTERVAL 1 HOUR
                                    + CAST(substr(dob_text, 28, 2) AS INTEGER) * INTERVAL 1 MINUTE)
                       END
           END AS dob_date,
           CASE WHEN regexp_full_match(registered_text,
                    '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}(Z|[+-][0-9]{2}:[0-9]{2})')
                THEN try_strptime(substr(registered_text, 1, 23), '%Y-%m-%dT%H:%M:%S.%g')
                     - CASE WHEN substr(registered_text, 24, 1) = 'Z' THEN INTERVAL 0 MINUTE
                            ELSE (CASE WHEN substr(registered_text, 24, 1) = '-' THEN -1 ELSE 1 END)
                                 * (CAST(substr(registered_text, 25, 2) AS INTEGER) * INTERVAL 1 HOUR
                                    + CAST(substr(registered_text, 28, 2) AS INTEGER) * INTERVAL 1 MINUTE)
                       END
           END AS registration_date
    FROM fld
),
cls AS (
    SELECT *,
           CASE WHEN txt IS NULL THEN 'bad_payload'
                WHEN j IS NULL THEN 'malformed_json'
                WHEN email IS NULL OR phone IS NULL OR cell IS NULL THEN 'missing_contact'
                WHEN dob_date IS NULL THEN 'bad_dob'
           END AS reject_reason,
           date_trunc('millisecond', arrival_ts) AS insertion_timestamp
    FROM ts
)
"""

REJECT_INVALID_SQL = MESSAGE_FIELDS_SQL + """
SELECT seq, arrival_ts, reject_reason FROM cls
"""

QUARANTINE_REJECTS_SQL = MESSAGE_FIELDS_SQL + """
SELECT seq, arrival_ts, reject_reason FROM cls WHERE reject_reason IS NOT NULL
"""

REJECT_REASON_COUNTS_SQL = MESSAGE_FIELDS_SQL + """
SELECT reject_reason, count(*) AS messages FROM cls
WHERE reject_reason IS NOT NULL GROUP BY reject_reason
"""

DECODE_PAYLOAD_SQL = MESSAGE_FIELDS_SQL + """
SELECT seq, txt AS value_text,
       CASE WHEN value IS NULL THEN NULL ELSE txt IS NOT NULL END AS valid_utf8
FROM cls
"""

PARSE_DOB_SQL = MESSAGE_FIELDS_SQL + """
SELECT seq, dob_text, dob_date FROM cls WHERE j IS NOT NULL
"""

PARSE_REGISTRATION_SQL = MESSAGE_FIELDS_SQL + """
SELECT seq, registered_text, registration_date FROM cls WHERE j IS NOT NULL
"""

DOB_HIERARCHY_SQL = MESSAGE_FIELDS_SQL + """
SELECT seq, dob_date,
       CAST(year(dob_date) AS VARCHAR) AS dob_year, CAST(month(dob_date) AS VARCHAR) AS dob_month,
       CAST(day(dob_date) AS VARCHAR) AS dob_day, CAST(hour(dob_date) AS VARCHAR) AS dob_hours,
       CAST(minute(dob_date) AS VARCHAR) AS dob_minutes
FROM cls WHERE reject_reason IS NULL
"""

DERIVE_AGE_SQL = MESSAGE_FIELDS_SQL + """
SELECT seq, CAST(2024 - year(dob_date) AS INTEGER) AS age FROM cls WHERE reject_reason IS NULL
"""

_COMPLETED_YEARS = """CAST(2024 - year(dob_date)
           - CASE WHEN month(dob_date) > 6 OR (month(dob_date) = 6 AND day(dob_date) > 30)
                  THEN 1 ELSE 0 END AS INTEGER)"""

VALIDATE_AGE_SQL = MESSAGE_FIELDS_SQL + f"""
SELECT seq, stated_age, {_COMPLETED_YEARS} AS computed_age,
       stated_age = {_COMPLETED_YEARS} AS age_matches
FROM cls WHERE reject_reason IS NULL
"""

AGE_VALIDATION_REPORT_SQL = MESSAGE_FIELDS_SQL + f"""
SELECT CAST(stated_age - {_COMPLETED_YEARS} AS INTEGER) AS age_diff, count(*) AS messages
FROM cls WHERE reject_reason IS NULL AND stated_age IS NOT NULL
GROUP BY 1
"""

STAMP_INSERTION_SQL = MESSAGE_FIELDS_SQL + """
SELECT seq, insertion_timestamp FROM cls
"""

EMAIL_DOMAIN_SQL = MESSAGE_FIELDS_SQL + """
SELECT seq,
       CASE WHEN contains(email, '@') AND regexp_extract(email, '@([^@]*)$', 1) <> ''
            THEN lower(regexp_extract(email, '@([^@]*)$', 1)) END AS email_domain
FROM cls WHERE j IS NOT NULL
"""

COMPLETE_NAME_SQL = MESSAGE_FIELDS_SQL + """
SELECT seq, coalesce(concat_ws(' ', first_name, last_name), '') AS complete_name
FROM cls WHERE j IS NOT NULL
"""

COMPLETE_ADDRESS_SQL = MESSAGE_FIELDS_SQL + """
SELECT seq,
       coalesce(concat_ws(', ', CAST(street_number AS VARCHAR), street_name, city, state,
                          country, postcode), '') AS complete_address
FROM cls WHERE j IS NOT NULL
"""

DEDUPE_REDELIVERIES_SQL = """
SELECT seq, any_value(kafka_partition) AS kafka_partition,
       timezone('UTC', any_value(arrival_ts)) AS arrival_ts,
       any_value(msg_key) AS msg_key, any_value(value) AS value
FROM profile_messages GROUP BY seq
"""

# Counts over the history key use plaintext emails: deterministic encryption maps distinct
# plaintexts to distinct ciphertexts, so the counts are the same.
INGEST_COUNTS_SQL = MESSAGE_FIELDS_SQL + """
SELECT count(*) AS received,
       count(*) FILTER (WHERE reject_reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected,
       (SELECT count(*) FROM (SELECT DISTINCT email, insertion_timestamp FROM cls
                              WHERE reject_reason IS NULL)) AS history_rows
FROM cls
"""

DISTINCT_USERS_BY_NATIONALITY_SQL = MESSAGE_FIELDS_SQL + """
, latest AS (
    SELECT email, arg_max_null(nat, (insertion_timestamp, seq)) AS nat
    FROM cls WHERE reject_reason IS NULL GROUP BY email
)
SELECT nat, count(*) AS users FROM latest WHERE nat IS NOT NULL GROUP BY nat
"""

VERSION_COUNTS_SQL_PLAIN = MESSAGE_FIELDS_SQL + """
SELECT email, count(DISTINCT insertion_timestamp) AS versions,
       min(insertion_timestamp) AS first_seen, max(insertion_timestamp) AS last_seen
FROM cls WHERE reject_reason IS NULL GROUP BY email
"""

STREAM_NATIONALITY_COUNTS_SQL = MESSAGE_FIELDS_SQL + """
SELECT nat, count(*) AS users FROM cls
WHERE reject_reason IS NULL AND nat IS NOT NULL GROUP BY nat
"""

STREAM_AVERAGE_AGE_SQL = MESSAGE_FIELDS_SQL + """
SELECT avg(2024 - year(dob_date)) AS average_age, count(*) AS messages
FROM cls WHERE reject_reason IS NULL
"""

STREAM_TOP_EMAIL_DOMAINS_SQL = MESSAGE_FIELDS_SQL + """
, d AS (
    SELECT lower(regexp_extract(email, '@([^@]*)$', 1)) AS email_domain FROM cls
    WHERE reject_reason IS NULL AND contains(email, '@') AND regexp_extract(email, '@([^@]*)$', 1) <> ''
)
SELECT email_domain, messages, CAST(rank AS INTEGER) AS rank FROM (
    SELECT email_domain, count(*) AS messages,
           row_number() OVER (ORDER BY count(*) DESC, email_domain ASC) AS rank
    FROM d GROUP BY email_domain
) WHERE rank <= 10
"""

FAN_OUT_SQL = MESSAGE_FIELDS_SQL + """
SELECT 'history' AS store,
       (SELECT count(*) FROM (SELECT DISTINCT email, insertion_timestamp FROM cls
                              WHERE reject_reason IS NULL)) AS rows,
       count(*) AS messages
FROM cls WHERE reject_reason IS NULL
UNION ALL
SELECT 'analytics', count(*), count(*) FROM cls WHERE reject_reason IS NULL
"""

FLATTEN_PROFILE_SQL = MESSAGE_FIELDS_SQL + """
SELECT seq,
       j->>'gender' AS gender,
       j->'name'->>'title' AS name_title,
       j->'name'->>'first' AS name_first,
       j->'name'->>'last' AS name_last,
       street_number AS location_street_number,
       j->'location'->'street'->>'name' AS location_street_name,
       j->'location'->>'city' AS location_city,
       j->'location'->>'state' AS location_state,
       j->'location'->>'country' AS location_country,
       j->'location'->>'postcode' AS location_postcode,
       j->'location'->'coordinates'->>'latitude' AS location_coordinates_latitude,
       j->'location'->'coordinates'->>'longitude' AS location_coordinates_longitude,
       j->'location'->'timezone'->>'offset' AS location_timezone_offset,
       j->'location'->'timezone'->>'description' AS location_timezone_description,
       j->>'email' AS email,
       j->'login'->>'uuid' AS login_uuid,
       j->'login'->>'username' AS login_username,
       j->'login'->>'password' AS login_password,
       j->'login'->>'salt' AS login_salt,
       j->'login'->>'md5' AS login_md5,
       j->'login'->>'sha1' AS login_sha1,
       j->'login'->>'sha256' AS login_sha256,
       j->'dob'->>'date' AS dob_date,
       CASE WHEN json_type(j->'dob'->'age') IN ('BIGINT', 'UBIGINT') THEN try_cast(j->'dob'->'age' AS INTEGER) END AS dob_age,
       j->'registered'->>'date' AS registered_date,
       CASE WHEN json_type(j->'registered'->'age') IN ('BIGINT', 'UBIGINT') THEN try_cast(j->'registered'->'age' AS INTEGER) END AS registered_age,
       j->>'phone' AS phone,
       j->>'cell' AS cell,
       j->'id'->>'name' AS id_name,
       j->'id'->>'value' AS id_value,
       j->'picture'->>'large' AS picture_large,
       j->'picture'->>'medium' AS picture_medium,
       j->'picture'->>'thumbnail' AS picture_thumbnail,
       j->>'nat' AS nat
FROM cls WHERE j IS NOT NULL
"""

INGEST_BY_DAY_SQL = MESSAGE_FIELDS_SQL + """
SELECT CAST(arrival_ts AS DATE) AS day, count(*) AS received,
       count(*) FILTER (WHERE reject_reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reject_reason = 'bad_payload') AS bad_payload,
       count(*) FILTER (WHERE reject_reason = 'malformed_json') AS malformed_json,
       count(*) FILTER (WHERE reject_reason = 'missing_contact') AS missing_contact,
       count(*) FILTER (WHERE reject_reason = 'bad_dob') AS bad_dob
FROM cls GROUP BY 1
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH msg AS (
    SELECT seq, any_value(kafka_partition) AS kafka_partition, timezone('UTC', any_value(arrival_ts)) AS arrival_ts
    FROM profile_messages GROUP BY seq
),
prev AS (SELECT *, lag(arrival_ts) OVER (ORDER BY seq) AS previous_arrival_ts FROM msg),
flagged AS (SELECT *, coalesce(previous_arrival_ts - arrival_ts > INTERVAL 1 HOUR, false) AS late FROM prev),
counted AS (
    SELECT *, count(*) FILTER (late) OVER (PARTITION BY kafka_partition) AS partition_late,
           count(*) OVER (PARTITION BY kafka_partition) AS partition_messages
    FROM flagged
)
SELECT seq, kafka_partition, arrival_ts, previous_arrival_ts, partition_late, partition_messages
FROM counted WHERE late
"""
