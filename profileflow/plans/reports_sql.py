"""DuckDB statements of the report results, over a view named ``analytics_docs``; tests compare the queries with them."""

_STORED_DATE = r"""CASE
    WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\.[0-9]{{3}}Z')
        THEN try_strptime(substr({c}, 1, 23), '%Y-%m-%dT%H:%M:%S.%g')
    WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\.[0-9]{{3}}')
        THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S.%g')
    WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
        THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S')
END"""

SCAN_ANALYTICS_SQL = """
SELECT doc_id, gender, age, complete_name, complete_address, timezone_offset, timezone_description, dob_date, dob_year, dob_month, dob_day, dob_hours, dob_minutes, registration_date, id_name, id_value, picture_thumbnail, nat,
       timezone('UTC', insertion_timestamp) AS insertion_timestamp, email_domain
FROM analytics_docs
"""

COERCE_DATES_SQL = f"""
SELECT doc_id, {_STORED_DATE.format(c="dob_date")} AS dob_date,
       {_STORED_DATE.format(c="registration_date")} AS registration_date
FROM analytics_docs
"""

REGISTRATION_VS_AGE_SQL = f"""
SELECT doc_id, {_STORED_DATE.format(c="registration_date")} AS registration_date, age
FROM analytics_docs
"""

REGISTRATIONS_BY_MONTH_SQL = f"""
SELECT strftime({_STORED_DATE.format(c="registration_date")}, '%Y-%m') AS month,
       count(*) AS documents
FROM analytics_docs
WHERE {_STORED_DATE.format(c="registration_date")} IS NOT NULL
GROUP BY 1
"""

USERS_BY_NATIONALITY_SQL = """
SELECT nat, count(*) AS users FROM analytics_docs WHERE nat IS NOT NULL GROUP BY nat
"""

RANK_NATIONALITIES_SQL = """
SELECT nat, users, CAST(row_number() OVER (ORDER BY users DESC, nat ASC) AS INTEGER) AS rank
FROM (SELECT nat, count(*) AS users FROM analytics_docs WHERE nat IS NOT NULL GROUP BY nat)
"""

AGE_BY_GENDER_SQL = """
SELECT gender, count(*) AS documents, CAST(sum(age) AS BIGINT) AS age_sum,
       avg(age) AS age_avg, min(age) AS age_min, max(age) AS age_max
FROM analytics_docs GROUP BY gender
"""

AGE_DISTRIBUTION_BY_GENDER_SQL = """
SELECT gender, age, count(*) AS documents FROM analytics_docs
WHERE age IS NOT NULL GROUP BY gender, age
"""

AVERAGE_AGE_SQL = """
SELECT avg(age) AS average_age, count(age) AS documents FROM analytics_docs
"""

AVERAGE_AGE_BY_NATIONALITY_SQL = """
SELECT nat, avg(age) AS average_age, count(age) AS documents FROM analytics_docs
WHERE nat IS NOT NULL GROUP BY nat
"""

TOP_EMAIL_DOMAINS_SQL = """
SELECT email_domain, documents, CAST(rank AS INTEGER) AS rank FROM (
    SELECT email_domain, documents,
           row_number() OVER (ORDER BY documents DESC, email_domain ASC) AS rank
    FROM (SELECT email_domain, count(*) AS documents FROM analytics_docs
          WHERE email_domain IS NOT NULL GROUP BY email_domain)
) WHERE rank <= 10
"""

WRITE_AGGREGATES_SQL = """
SELECT 'users_by_nationality' AS report, nat AS grp, CAST(count(*) AS DOUBLE) AS value
FROM analytics_docs WHERE nat IS NOT NULL GROUP BY nat
UNION ALL
SELECT 'average_age', NULL, avg(age) FROM analytics_docs
UNION ALL
SELECT 'top_email_domains', email_domain, CAST(documents AS DOUBLE) FROM (
    SELECT email_domain, count(*) AS documents FROM analytics_docs
    WHERE email_domain IS NOT NULL GROUP BY email_domain
    ORDER BY documents DESC, email_domain ASC LIMIT 10
)
"""
