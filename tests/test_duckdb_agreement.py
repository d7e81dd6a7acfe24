"""Each query with a DuckDB statement of its result gives the same rows as DuckDB."""

from __future__ import annotations

import pytest
from compare import assert_same_rows, duck, rows_of

from profileflow.plans import (
    history,
    messages,
    messages_sql,
    producer,
    producer_sql,
    reports,
    reports_sql,
)

PAIRS = [
    (messages.reject_invalid, messages_sql.REJECT_INVALID_SQL),
    (messages.quarantine_rejects, messages_sql.QUARANTINE_REJECTS_SQL),
    (messages.reject_reason_counts, messages_sql.REJECT_REASON_COUNTS_SQL),
    (messages.ingest_by_day, messages_sql.INGEST_BY_DAY_SQL),
    (messages.late_arrival_report, messages_sql.LATE_ARRIVAL_REPORT_SQL),
    (messages.decode_payload, messages_sql.DECODE_PAYLOAD_SQL),
    (messages.parse_dob, messages_sql.PARSE_DOB_SQL),
    (messages.parse_registration, messages_sql.PARSE_REGISTRATION_SQL),
    (messages.dob_hierarchy, messages_sql.DOB_HIERARCHY_SQL),
    (messages.derive_age, messages_sql.DERIVE_AGE_SQL),
    (messages.validate_age, messages_sql.VALIDATE_AGE_SQL),
    (messages.age_validation_report, messages_sql.AGE_VALIDATION_REPORT_SQL),
    (messages.stamp_insertion, messages_sql.STAMP_INSERTION_SQL),
    (messages.email_domain, messages_sql.EMAIL_DOMAIN_SQL),
    (messages.complete_name, messages_sql.COMPLETE_NAME_SQL),
    (messages.complete_address, messages_sql.COMPLETE_ADDRESS_SQL),
    (messages.dedupe_redeliveries, messages_sql.DEDUPE_REDELIVERIES_SQL),
    (messages.flatten_profile, messages_sql.FLATTEN_PROFILE_SQL),
    (history.distinct_users_by_nationality, messages_sql.DISTINCT_USERS_BY_NATIONALITY_SQL),
    (reports.scan_analytics, reports_sql.SCAN_ANALYTICS_SQL),
    (reports.coerce_dates, reports_sql.COERCE_DATES_SQL),
    (reports.registration_vs_age, reports_sql.REGISTRATION_VS_AGE_SQL),
    (reports.registrations_by_month, reports_sql.REGISTRATIONS_BY_MONTH_SQL),
    (reports.users_by_nationality, reports_sql.USERS_BY_NATIONALITY_SQL),
    (reports.rank_nationalities, reports_sql.RANK_NATIONALITIES_SQL),
    (reports.age_by_gender, reports_sql.AGE_BY_GENDER_SQL),
    (reports.age_distribution_by_gender, reports_sql.AGE_DISTRIBUTION_BY_GENDER_SQL),
    (reports.average_age, reports_sql.AVERAGE_AGE_SQL),
    (reports.average_age_by_nationality, reports_sql.AVERAGE_AGE_BY_NATIONALITY_SQL),
    (reports.top_email_domains, reports_sql.TOP_EMAIL_DOMAINS_SQL),
    (reports.write_aggregates, reports_sql.WRITE_AGGREGATES_SQL),
    (producer.filter_ok_responses, producer_sql.FILTER_OK_RESPONSES_SQL),
    (producer.fetch_outcomes, producer_sql.FETCH_OUTCOMES_SQL),
]


@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_odd_tables(spark, odd, query, sql):
    assert_same_rows(rows_of(query(spark, odd)), duck(odd, sql))


@pytest.mark.parametrize("query,sql", PAIRS[:19], ids=[q.__name__ for q, _ in PAIRS[:19]])
def test_sf001_tables(spark, sf001, query, sql):
    assert_same_rows(rows_of(query(spark, sf001)), duck(sf001, sql))


def test_unwrapped_profiles_match_as_json(spark, odd):
    import json

    got = {r.response_id: json.loads(r.profile_json) for r in producer.unwrap_envelope(spark, odd).collect()}
    ids = duck(odd, producer_sql.UNWRAP_ENVELOPE_COUNT_SQL)
    assert set(got) == {i for i, _ in ids}
    firsts = dict(
        duck(
            odd,
            "SELECT response_id, any_value(body)->'results'->>0 FROM api_responses "
            "WHERE status_code = 200 AND try(json_valid(body)) AND try(json_type(body)) = 'OBJECT' "
            "AND try(json_array_length(body, '$.results')) > 0 GROUP BY 1",
        )
    )
    assert all(json.loads(firsts[k]) == v for k, v in got.items())
    all_rows = producer.unwrap_all_results(spark, odd).select("response_id", "position", "requested_at")
    assert_same_rows(rows_of(all_rows), duck(odd, producer_sql.UNWRAP_ALL_RESULTS_COUNT_SQL))
