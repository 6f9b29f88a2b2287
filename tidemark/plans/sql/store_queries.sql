-- Final SELECTs over the store prelude, one block per job.
-- name: data_bounds
SELECT first_d AS first_usage_date, last_d AS last_usage_date FROM bounds
-- name: reference_calendar
SELECT reference_date, date_index FROM cal
-- name: eligible_spine
SELECT reference_date, account_id FROM spine
-- name: churn_labels
SELECT reference_date, account_id, churned_in_horizon, label_known_at FROM lab
-- name: usage_account_day
SELECT * FROM uday
-- name: usage_window_features
SELECT * FROM uw
-- name: last_use_days
SELECT * FROM lu
-- name: ticket_window_features
SELECT * FROM tw
-- name: open_tickets_asof
SELECT * FROM ot
-- name: billing_window_features
SELECT * FROM bw
-- name: event_flags
SELECT * FROM ew
-- name: nps_asof
SELECT * FROM np
-- name: profile_features
SELECT *, CAST(NULL AS DECIMAL(8, 4)) AS mrr_change_90d_pct, CAST(NULL AS INTEGER) AS seats_change_90d FROM pf
-- name: build_report
SELECT count(DISTINCT reference_date) AS reference_dates, count(*) AS rows,
       count(churned_in_horizon) AS labelled, count(*) FILTER (WHERE churned_in_horizon) AS positives,
       coalesce(100.0 * count(*) FILTER (WHERE churned_in_horizon) / nullif(count(churned_in_horizon), 0), 0)
           AS base_rate_pct
FROM lab
-- name: table_row_counts
SELECT 'accounts' AS table_name, (SELECT count(*) FROM accounts) AS row_count
UNION ALL SELECT 'usage_daily', (SELECT count(*) FROM usage_daily)
UNION ALL SELECT 'support_tickets', (SELECT count(*) FROM support_tickets)
UNION ALL SELECT 'invoices', (SELECT count(*) FROM invoices)
UNION ALL SELECT 'nps_responses', (SELECT count(*) FROM nps_responses)
UNION ALL SELECT 'account_events', (SELECT count(*) FROM account_events)
UNION ALL SELECT 'prediction_log', (SELECT count(*) FROM prediction_log)
UNION ALL SELECT 'training_runs', (SELECT count(*) FROM training_runs)
UNION ALL SELECT 'model_versions', (SELECT count(*) FROM model_versions)
UNION ALL SELECT 'evaluations', (SELECT count(*) FROM evaluations)
-- name: clean_sources
, known AS (SELECT DISTINCT account_id FROM accounts),
u_d AS (SELECT DISTINCT * FROM usage_daily),
t_l AS (SELECT * FROM tickets_d QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC, closed_at DESC NULLS LAST) = 1),
i_d AS (SELECT DISTINCT invoice_id, account_id, issued_at, due_at, paid_at, amount_eur, lower(trim(status)) AS status FROM invoices),
n_d AS (SELECT DISTINCT * FROM nps_responses),
e_d AS (SELECT DISTINCT event_id, account_id, occurred_at, lower(trim(event_type)) AS event_type, detail FROM account_events),
tagged AS (
    SELECT 'usage_daily' AS table_name, CASE
        WHEN account_id NOT IN (SELECT account_id FROM known) THEN 'orphan'
        WHEN coalesce(active_users, 0) < 0 OR coalesce(sessions, 0) < 0 OR coalesce(api_calls, 0) < 0
          OR coalesce(features_used, 0) < 0 OR coalesce(error_events, 0) < 0 THEN 'negative_count' END AS rule
    FROM u_d
    UNION ALL
    SELECT 'support_tickets', CASE
        WHEN account_id NOT IN (SELECT account_id FROM known) THEN 'orphan'
        WHEN priority IS NULL OR priority NOT IN ('p1', 'p2', 'p3') THEN 'bad_priority'
        WHEN closed_at < opened_at THEN 'closed_before_open'
        WHEN satisfaction IS NOT NULL AND satisfaction NOT BETWEEN 1 AND 5 THEN 'bad_satisfaction' END
    FROM t_l
    UNION ALL
    SELECT 'invoices', CASE
        WHEN account_id NOT IN (SELECT account_id FROM known) THEN 'orphan'
        WHEN status IS NULL OR status NOT IN ('paid', 'open', 'failed', 'written_off') THEN 'bad_status' END
    FROM i_d
    UNION ALL
    SELECT 'nps_responses', CASE
        WHEN account_id NOT IN (SELECT account_id FROM known) THEN 'orphan'
        WHEN score IS NULL OR score NOT BETWEEN 0 AND 10 THEN 'bad_score' END
    FROM n_d
    UNION ALL
    SELECT 'account_events', CASE
        WHEN account_id NOT IN (SELECT account_id FROM known) THEN 'orphan'
        WHEN event_type IS NULL OR event_type NOT IN ('signup', 'plan_upgrade', 'plan_downgrade', 'seat_increase',
            'seat_decrease', 'champion_left', 'renewal', 'qbr_held', 'churn') THEN 'bad_event_type' END
    FROM e_d
),
removed AS (
    SELECT table_name, rule, count(*) AS rows FROM tagged WHERE rule IS NOT NULL GROUP BY ALL
    UNION ALL SELECT 'accounts', 'duplicate', (SELECT count(*) FROM accounts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM accounts))
    UNION ALL SELECT 'usage_daily', 'duplicate', (SELECT count(*) FROM usage_daily) - (SELECT count(*) FROM u_d)
    UNION ALL SELECT 'support_tickets', 'duplicate', (SELECT count(*) FROM support_tickets) - (SELECT count(*) FROM tickets_d)
    UNION ALL SELECT 'support_tickets', 'superseded', (SELECT count(*) FROM tickets_d) - (SELECT count(*) FROM t_l)
    UNION ALL SELECT 'invoices', 'duplicate', (SELECT count(*) FROM invoices) - (SELECT count(*) FROM i_d)
    UNION ALL SELECT 'nps_responses', 'duplicate', (SELECT count(*) FROM nps_responses) - (SELECT count(*) FROM n_d)
    UNION ALL SELECT 'account_events', 'duplicate', (SELECT count(*) FROM account_events) - (SELECT count(*) FROM e_d)
)
SELECT table_name, rule, CAST(rows AS BIGINT) AS rows FROM removed WHERE rows > 0
-- name: source_quality_report
, known AS (SELECT DISTINCT account_id FROM accounts),
checks AS (
    SELECT 'accounts' AS table_name, 'bad_segment' AS "check", count(*) FILTER (WHERE segment IS NULL OR segment NOT IN ('smb', 'mid_market', 'enterprise')) AS violations FROM accounts
    UNION ALL SELECT 'accounts', 'seats_not_positive', count(*) FILTER (WHERE seats <= 0) FROM accounts
    UNION ALL SELECT 'accounts', 'mrr_negative', count(*) FILTER (WHERE mrr_eur < 0) FROM accounts
    UNION ALL SELECT 'accounts', 'churn_not_after_signup', count(*) FILTER (WHERE churn_date <= signup_date) FROM accounts
    UNION ALL SELECT 'usage_daily', 'negative_count', count(*) FILTER (WHERE active_users < 0 OR sessions < 0 OR api_calls < 0 OR features_used < 0 OR error_events < 0) FROM usage_daily
    UNION ALL SELECT 'usage_daily', 'duplicate_key', count(*) - (SELECT count(*) FROM (SELECT DISTINCT account_id, workspace_id, usage_date FROM usage_daily)) FROM usage_daily
    UNION ALL SELECT 'support_tickets', 'bad_priority', count(*) FILTER (WHERE priority IS NULL OR priority NOT IN ('p1', 'p2', 'p3')) FROM support_tickets
    UNION ALL SELECT 'support_tickets', 'bad_satisfaction', count(*) FILTER (WHERE satisfaction IS NOT NULL AND satisfaction NOT BETWEEN 1 AND 5) FROM support_tickets
    UNION ALL SELECT 'support_tickets', 'orphan', count(*) FILTER (WHERE account_id NOT IN (SELECT account_id FROM known)) FROM support_tickets
    UNION ALL SELECT 'invoices', 'bad_status', count(*) FILTER (WHERE status IS NULL OR status NOT IN ('paid', 'open', 'failed', 'written_off')) FROM invoices
    UNION ALL SELECT 'invoices', 'duplicate_key', count(*) - count(DISTINCT invoice_id) FROM invoices
    UNION ALL SELECT 'invoices', 'orphan', count(*) FILTER (WHERE account_id NOT IN (SELECT account_id FROM known)) FROM invoices
    UNION ALL SELECT 'nps_responses', 'bad_score', count(*) FILTER (WHERE score IS NULL OR score NOT BETWEEN 0 AND 10) FROM nps_responses
    UNION ALL SELECT 'nps_responses', 'orphan', count(*) FILTER (WHERE account_id NOT IN (SELECT account_id FROM known)) FROM nps_responses
    UNION ALL SELECT 'account_events', 'bad_event_type', count(*) FILTER (WHERE event_type IS NULL OR event_type NOT IN ('signup', 'plan_upgrade', 'plan_downgrade', 'seat_increase', 'seat_decrease', 'champion_left', 'renewal', 'qbr_held', 'churn')) FROM account_events
    UNION ALL SELECT 'account_events', 'orphan', count(*) FILTER (WHERE account_id NOT IN (SELECT account_id FROM known)) FROM account_events
    UNION ALL SELECT 'model_versions', 'extra_production', coalesce(sum(n - 1), 0) FROM (SELECT model_name, count(*) AS n FROM model_versions WHERE stage = 'production' GROUP BY model_name)
)
SELECT table_name, "check", CAST(violations AS BIGINT) AS violations FROM checks
-- name: late_usage_restatement
, k_rows AS (
    SELECT s.reference_date, s.account_id, s.seats, u.usage_date,
           sum(u.active_users) AS active_users, sum(u.sessions) AS sessions, sum(coalesce(u.api_calls, 0)) AS api_calls,
           max(coalesce(u.features_used, 0)) AS features_used, sum(u.error_events) AS error_events
    FROM spine s LEFT JOIN usage_c u
      ON u.account_id = s.account_id AND u.usage_date < s.reference_date AND u.usage_date >= s.reference_date - 400
     AND u.loaded_at < CAST(s.reference_date + 1 AS TIMESTAMP)
    GROUP BY ALL
),
k_sums AS (
    SELECT reference_date, account_id, seats,
           count(usage_date) FILTER (WHERE usage_date >= reference_date - 28) AS n28,
           sum(active_users) FILTER (WHERE usage_date >= reference_date - 28) AS users28,
           sum(sessions) FILTER (WHERE usage_date >= reference_date - 28) AS sess28,
           sum(api_calls) FILTER (WHERE usage_date >= reference_date - 28) AS api28,
           sum(features_used) FILTER (WHERE usage_date >= reference_date - 28) AS fu28,
           sum(error_events) FILTER (WHERE usage_date >= reference_date - 28) AS err28,
           count(usage_date) FILTER (WHERE usage_date >= reference_date - 28 AND active_users = 0) AS zero28,
           count(usage_date) FILTER (WHERE usage_date >= reference_date - 90) AS n90,
           sum(active_users) FILTER (WHERE usage_date >= reference_date - 90) AS users90,
           coalesce(min(reference_date - usage_date) FILTER (WHERE active_users > 0), 400) AS days_since_last_use
    FROM k_rows GROUP BY ALL
),
k_milli AS (
    SELECT *, CASE WHEN n28 > 0 THEN (2000 * users28 + n28) // (2 * n28) END AS x28,
           CASE WHEN n90 > 0 THEN (2000 * users90 + n90) // (2 * n90) END AS x90
    FROM k_sums
),
known AS (
    SELECT reference_date, account_id,
           x28 / 1000.0 AS active_users_28d_avg,
           CASE WHEN seats > 0 AND x28 IS NOT NULL THEN ((20000 * x28 + 1000 * seats) // (2000 * seats)) / 10000.0 END AS seat_utilisation_28d,
           sess28 AS sessions_28d, api28 AS api_calls_28d,
           CASE WHEN n28 > 0 THEN ((2000 * fu28 + n28) // (2 * n28)) / 1000.0 END AS features_used_28d,
           CASE WHEN x28 IS NOT NULL AND x90 > 0 THEN ((20000 * x28 + x90) // (2 * x90)) / 10000.0 END AS usage_trend_28d_vs_90d,
           CASE WHEN n28 > 0 THEN zero28 ELSE 28 END AS zero_usage_days_28d,
           CASE WHEN sess28 > 0 THEN ((200000 * err28 + sess28) // (2 * sess28)) / 100000.0 END AS error_rate_28d,
           days_since_last_use
    FROM k_milli
),
sides AS (
SELECT reference_date, 'active_users_28d_avg' AS feature, CAST(known.active_users_28d_avg AS DOUBLE) AS known, CAST(uw.active_users_28d_avg AS DOUBLE) AS final
    FROM known JOIN uw USING (reference_date, account_id) JOIN lu USING (reference_date, account_id)
    UNION ALL SELECT reference_date, 'seat_utilisation_28d' AS feature, CAST(known.seat_utilisation_28d AS DOUBLE) AS known, CAST(uw.seat_utilisation_28d AS DOUBLE) AS final
    FROM known JOIN uw USING (reference_date, account_id) JOIN lu USING (reference_date, account_id)
    UNION ALL SELECT reference_date, 'sessions_28d' AS feature, CAST(known.sessions_28d AS DOUBLE) AS known, CAST(uw.sessions_28d AS DOUBLE) AS final
    FROM known JOIN uw USING (reference_date, account_id) JOIN lu USING (reference_date, account_id)
    UNION ALL SELECT reference_date, 'api_calls_28d' AS feature, CAST(known.api_calls_28d AS DOUBLE) AS known, CAST(uw.api_calls_28d AS DOUBLE) AS final
    FROM known JOIN uw USING (reference_date, account_id) JOIN lu USING (reference_date, account_id)
    UNION ALL SELECT reference_date, 'features_used_28d' AS feature, CAST(known.features_used_28d AS DOUBLE) AS known, CAST(uw.features_used_28d AS DOUBLE) AS final
    FROM known JOIN uw USING (reference_date, account_id) JOIN lu USING (reference_date, account_id)
    UNION ALL SELECT reference_date, 'usage_trend_28d_vs_90d' AS feature, CAST(known.usage_trend_28d_vs_90d AS DOUBLE) AS known, CAST(uw.usage_trend_28d_vs_90d AS DOUBLE) AS final
    FROM known JOIN uw USING (reference_date, account_id) JOIN lu USING (reference_date, account_id)
    UNION ALL SELECT reference_date, 'zero_usage_days_28d' AS feature, CAST(known.zero_usage_days_28d AS DOUBLE) AS known, CAST(uw.zero_usage_days_28d AS DOUBLE) AS final
    FROM known JOIN uw USING (reference_date, account_id) JOIN lu USING (reference_date, account_id)
    UNION ALL SELECT reference_date, 'error_rate_28d' AS feature, CAST(known.error_rate_28d AS DOUBLE) AS known, CAST(uw.error_rate_28d AS DOUBLE) AS final
    FROM known JOIN uw USING (reference_date, account_id) JOIN lu USING (reference_date, account_id)
    UNION ALL SELECT reference_date, 'days_since_last_use' AS feature, CAST(known.days_since_last_use AS DOUBLE) AS known, CAST(lu.days_since_last_use AS DOUBLE) AS final
    FROM known JOIN uw USING (reference_date, account_id) JOIN lu USING (reference_date, account_id)
)
SELECT reference_date, feature, count(*) AS accounts, count(*) FILTER (WHERE known IS DISTINCT FROM final) AS restated,
       count(*) FILTER (WHERE known IS NULL AND final IS NOT NULL) AS appeared
FROM sides GROUP BY reference_date, feature
-- name: account_state_asof
, ch AS (
    SELECT account_id, occurred_at, occurred_at || coalesce(event_id, '') AS o,
           CASE WHEN event_type LIKE 'seat%' AND json_type(detail, '$.seats_before') LIKE '%BIGINT' AND json_type(detail, '$.seats_after') LIKE '%BIGINT'
                THEN [CAST(detail->>'$.seats_before' AS INTEGER), CAST(detail->>'$.seats_after' AS INTEGER)] END AS s,
           CASE WHEN event_type LIKE 'plan%' AND json_type(detail, '$.from_plan') = 'VARCHAR' AND json_type(detail, '$.to_plan') = 'VARCHAR'
                THEN [detail->>'$.from_plan', detail->>'$.to_plan'] END AS p
    FROM events_c WHERE event_type IN ('seat_increase', 'seat_decrease', 'plan_upgrade', 'plan_downgrade')
),
days AS (
    SELECT reference_date, account_id, signup_date, seats, plan, back, CAST(reference_date - back AS DATE) AS x
    FROM (SELECT *, unnest([0, 90]) AS back FROM spine)
),
st AS (
    SELECT d.reference_date, d.account_id, d.signup_date, d.back,
           coalesce(arg_max(s[2], o) FILTER (WHERE s IS NOT NULL AND occurred_at < x), arg_min(s[1], o) FILTER (WHERE s IS NOT NULL AND occurred_at >= x), d.seats) AS seats,
           coalesce(arg_max(p[2], o) FILTER (WHERE p IS NOT NULL AND occurred_at < x), arg_min(p[1], o) FILTER (WHERE p IS NOT NULL AND occurred_at >= x), d.plan) AS plan
    FROM days d LEFT JOIN ch USING (account_id) GROUP BY d.reference_date, d.account_id, d.signup_date, d.back, d.seats, d.plan
),
bi AS (
    SELECT d.reference_date, d.account_id, d.back, arg_max(amount_eur, issued_at || coalesce(invoice_id, '')) AS billed
    FROM days d JOIN invoices_c i ON i.account_id = d.account_id AND i.amount_eur > 0 AND i.issued_at < d.x GROUP BY ALL
)
SELECT n.reference_date, n.account_id, n.plan, n.seats,
       CASE WHEN n.signup_date < n.reference_date - 90 THEN n.seats - w.seats END AS seats_change_90d,
       b.billed AS billed_eur, 100.0 * (b.billed - c.billed) / CAST(c.billed AS DOUBLE) AS billed_change_90d_pct
FROM st n JOIN st w ON n.reference_date = w.reference_date AND n.account_id = w.account_id AND w.back = 90
LEFT JOIN bi b ON b.reference_date = n.reference_date AND b.account_id = n.account_id AND b.back = 0
LEFT JOIN bi c ON c.reference_date = n.reference_date AND c.account_id = n.account_id AND c.back = 90
WHERE n.back = 0
