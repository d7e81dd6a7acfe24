"""DuckDB statements of the reply results, over a view named ``api_responses``; tests compare the queries with them."""

_ENVELOPE = """
WITH r AS (
    SELECT response_id, timezone('UTC', any_value(requested_at)) AS requested_at,
           any_value(status_code) AS status_code, any_value(body) AS body
    FROM api_responses GROUP BY response_id
),
e AS (
    SELECT *,
           coalesce(body IS NOT NULL AND coalesce(try(json_valid(body)), false)
                    AND try(json_type(body)) = 'OBJECT'
                    AND try(json_type(body, '$.results')) = 'ARRAY'
                    AND try(json_array_length(body, '$.results')) > 0, false) AS has_results
    FROM r
)
"""

FILTER_OK_RESPONSES_SQL = """
SELECT response_id, timezone('UTC', any_value(requested_at)) AS requested_at,
       any_value(status_code) AS status_code,
       any_value(body) AS body
FROM api_responses WHERE status_code = 200 GROUP BY response_id
"""

FETCH_OUTCOMES_SQL = _ENVELOPE + """
SELECT status_code, count(*) AS responses, count(*) FILTER (WHERE has_results) AS with_profiles,
       CAST(coalesce(sum(CASE WHEN has_results THEN try(json_array_length(body, '$.results')) END), 0)
            AS BIGINT) AS profiles
FROM e GROUP BY status_code
"""

# Row counts per response only; profile texts are compared as parsed JSON in the tests.
UNWRAP_ENVELOPE_COUNT_SQL = _ENVELOPE + """
SELECT response_id, requested_at FROM e WHERE status_code = 200 AND has_results
"""

UNWRAP_ALL_RESULTS_COUNT_SQL = _ENVELOPE + """
SELECT response_id, CAST(p.i AS INTEGER) AS position, requested_at
FROM (SELECT * FROM e WHERE status_code = 200 AND has_results) AS ok,
     range(0, CAST(try(json_array_length(ok.body, '$.results')) AS BIGINT)) AS p(i)
"""
