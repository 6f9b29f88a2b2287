-- Brute-force point-in-time store over the raw tables (DuckDB): cleaning,
-- calendar, spine and every feature as a plain range join per reference
-- date. Roundings are done in exact integer arithmetic (half up).
WITH
acc AS (
    SELECT DISTINCT account_id, company_name, lower(trim(segment)) AS segment, industry, country,
           signup_date, plan, seats, mrr_eur, contract_term_months, renewal_date, has_csm, churn_date
    FROM accounts
),
usage_c AS (
    SELECT DISTINCT * FROM usage_daily
    WHERE account_id IN (SELECT account_id FROM accounts)
      AND coalesce(active_users, 0) >= 0 AND coalesce(sessions, 0) >= 0
      AND coalesce(api_calls, 0) >= 0 AND coalesce(features_used, 0) >= 0
      AND coalesce(error_events, 0) >= 0
),
tickets_d AS (
    SELECT DISTINCT ticket_id, account_id, opened_at, closed_at, lower(trim(priority)) AS priority,
           category, satisfaction, updated_at
    FROM support_tickets
),
tickets_c AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY ticket_id
                                     ORDER BY updated_at DESC, closed_at DESC NULLS LAST) AS rn
        FROM tickets_d
    )
    WHERE rn = 1
      AND account_id IN (SELECT account_id FROM accounts)
      AND priority IN ('p1', 'p2', 'p3')
      AND NOT coalesce(closed_at < opened_at, false)
      AND (satisfaction IS NULL OR satisfaction BETWEEN 1 AND 5)
),
invoices_c AS (
    SELECT DISTINCT invoice_id, account_id, issued_at, due_at, paid_at, amount_eur,
           lower(trim(status)) AS status
    FROM invoices
    WHERE account_id IN (SELECT account_id FROM accounts)
      AND lower(trim(status)) IN ('paid', 'open', 'failed', 'written_off')
),
nps_c AS (
    SELECT DISTINCT * FROM nps_responses
    WHERE account_id IN (SELECT account_id FROM accounts)
      AND score IS NOT NULL AND score BETWEEN 0 AND 10
),
events_c AS (
    SELECT DISTINCT event_id, account_id, occurred_at, lower(trim(event_type)) AS event_type, detail
    FROM account_events
    WHERE account_id IN (SELECT account_id FROM accounts)
      AND lower(trim(event_type)) IN ('signup', 'plan_upgrade', 'plan_downgrade', 'seat_increase',
          'seat_decrease', 'champion_left', 'renewal', 'qbr_held', 'churn')
),
bounds AS (SELECT min(usage_date) AS first_d, max(usage_date) AS last_d FROM usage_c),
cal AS (
    SELECT CAST(first_d + CAST(120 + 14 * k AS INTEGER) AS DATE) AS reference_date,
           CAST(k AS INTEGER) AS date_index
    FROM bounds, range(0, 100000) AS t(k)
    WHERE first_d + CAST(120 + 14 * k AS INTEGER) <= last_d
),
spine AS (
    SELECT c.reference_date, a.*,
           CAST(c.reference_date - DATE '1970-01-01' AS BIGINT) * 86400000000 AS r_us
    FROM cal c JOIN acc a
      ON a.signup_date < c.reference_date
     AND (a.churn_date IS NULL OR a.churn_date >= c.reference_date)
),
uday AS (
    SELECT account_id, usage_date,
           sum(active_users) AS active_users, sum(sessions) AS sessions,
           sum(coalesce(api_calls, 0)) AS api_calls, max(coalesce(features_used, 0)) AS features_used,
           sum(error_events) AS error_events, count(DISTINCT workspace_id) AS workspaces
    FROM usage_c GROUP BY account_id, usage_date
),
uw_raw AS (
    SELECT s.reference_date, s.account_id, s.seats,
           count(d.usage_date) FILTER (WHERE d.usage_date >= s.reference_date - 28) AS n28,
           sum(d.active_users) FILTER (WHERE d.usage_date >= s.reference_date - 28) AS users28,
           sum(d.sessions) FILTER (WHERE d.usage_date >= s.reference_date - 28) AS sess28,
           sum(d.api_calls) FILTER (WHERE d.usage_date >= s.reference_date - 28) AS api28,
           sum(d.features_used) FILTER (WHERE d.usage_date >= s.reference_date - 28) AS fu28,
           sum(d.error_events) FILTER (WHERE d.usage_date >= s.reference_date - 28) AS err28,
           count(d.usage_date) FILTER (WHERE d.usage_date >= s.reference_date - 28
                                       AND d.active_users = 0) AS zero28,
           count(d.usage_date) AS n90, sum(d.active_users) AS users90
    FROM spine s LEFT JOIN uday d
      ON d.account_id = s.account_id AND d.usage_date < s.reference_date
     AND d.usage_date >= s.reference_date - 90
    GROUP BY s.reference_date, s.account_id, s.seats
),
uw_milli AS (
    SELECT *,
           CASE WHEN n28 > 0 THEN (2000 * users28 + n28) // (2 * n28) END AS x28,
           CASE WHEN n90 > 0 THEN (2000 * users90 + n90) // (2 * n90) END AS x90
    FROM uw_raw
),
uw AS (
    SELECT reference_date, account_id,
           x28 / 1000.0 AS active_users_28d_avg,
           CASE WHEN seats > 0 AND x28 IS NOT NULL
                THEN ((20000 * x28 + 1000 * seats) // (2000 * seats)) / 10000.0 END AS seat_utilisation_28d,
           sess28 AS sessions_28d,
           api28 AS api_calls_28d,
           CASE WHEN n28 > 0 THEN ((2000 * fu28 + n28) // (2 * n28)) / 1000.0 END AS features_used_28d,
           CASE WHEN x28 IS NOT NULL AND x90 > 0
                THEN ((20000 * x28 + x90) // (2 * x90)) / 10000.0 END AS usage_trend_28d_vs_90d,
           CASE WHEN n28 > 0 THEN zero28 ELSE 28 END AS zero_usage_days_28d,
           CASE WHEN sess28 > 0
                THEN ((200000 * err28 + sess28) // (2 * sess28)) / 100000.0 END AS error_rate_28d
    FROM uw_milli
),
lu AS (
    SELECT s.reference_date, s.account_id,
           coalesce(min(s.reference_date - d.usage_date), 400) AS days_since_last_use
    FROM spine s LEFT JOIN uday d
      ON d.account_id = s.account_id AND d.usage_date < s.reference_date
     AND d.usage_date >= s.reference_date - 400 AND d.active_users > 0
    GROUP BY s.reference_date, s.account_id
),
tw_raw AS (
    SELECT s.reference_date, s.account_id,
           count(t.ticket_id) FILTER (WHERE epoch_us(t.opened_at) >= s.r_us - 90 * 86400000000) AS t90,
           count(t.ticket_id) FILTER (WHERE epoch_us(t.opened_at) >= s.r_us - 90 * 86400000000
                                      AND t.priority = 'p1') AS p1_90,
           count(t.ticket_id) FILTER (WHERE epoch_us(t.opened_at) >= s.r_us - 90 * 86400000000
                                      AND epoch_us(t.closed_at) < s.r_us) AS res_n,
           sum(epoch_us(t.closed_at) - epoch_us(t.opened_at))
               FILTER (WHERE epoch_us(t.opened_at) >= s.r_us - 90 * 86400000000
                       AND epoch_us(t.closed_at) < s.r_us) AS res_us,
           count(t.satisfaction) FILTER (WHERE epoch_us(t.closed_at) < s.r_us) AS sat_n,
           sum(t.satisfaction) FILTER (WHERE epoch_us(t.closed_at) < s.r_us) AS sat_sum
    FROM spine s LEFT JOIN tickets_c t
      ON t.account_id = s.account_id AND epoch_us(t.opened_at) < s.r_us
     AND epoch_us(t.opened_at) >= s.r_us - 180 * 86400000000
    GROUP BY s.reference_date, s.account_id
),
tw AS (
    SELECT reference_date, account_id, t90 AS tickets_90d, p1_90 AS tickets_p1_90d,
           CASE WHEN res_n > 0 THEN ((200 * res_us + res_n * 3600000000) // (2 * res_n * 3600000000)) / 100.0
           END AS avg_resolution_hours_90d,
           CASE WHEN sat_n > 0 THEN ((200 * sat_sum + sat_n) // (2 * sat_n)) / 100.0 END AS avg_satisfaction_180d
    FROM tw_raw
),
ot AS (
    SELECT s.reference_date, s.account_id, count(t.ticket_id) AS open_tickets
    FROM spine s LEFT JOIN tickets_c t
      ON t.account_id = s.account_id AND epoch_us(t.opened_at) < s.r_us
     AND (t.closed_at IS NULL OR epoch_us(t.closed_at) >= s.r_us)
    GROUP BY s.reference_date, s.account_id
),
bw AS (
    SELECT s.reference_date, s.account_id,
           count(i.invoice_id) FILTER (WHERE (i.paid_at < s.reference_date AND i.paid_at > i.due_at)
               OR ((i.paid_at IS NULL OR i.paid_at >= s.reference_date) AND i.due_at < s.reference_date))
               AS late_payments_180d,
           count(i.invoice_id) FILTER (WHERE i.issued_at >= s.reference_date - 90 AND i.status = 'failed')
               AS failed_payments_90d,
           coalesce(max(CASE
               WHEN (i.paid_at IS NULL OR i.paid_at >= s.reference_date) AND i.due_at < s.reference_date
                   THEN s.reference_date - i.due_at
               WHEN i.paid_at < s.reference_date AND i.paid_at > i.due_at THEN i.paid_at - i.due_at
               ELSE 0 END), 0) AS max_days_overdue_180d
    FROM spine s LEFT JOIN invoices_c i
      ON i.account_id = s.account_id AND i.issued_at < s.reference_date
     AND i.issued_at >= s.reference_date - 180
    GROUP BY s.reference_date, s.account_id
),
ew AS (
    SELECT s.reference_date, s.account_id,
           coalesce(bool_or(e.event_type = 'plan_downgrade'), false) AS had_downgrade_180d,
           coalesce(bool_or(e.event_type = 'plan_upgrade'), false) AS had_upgrade_180d,
           coalesce(bool_or(e.event_type = 'champion_left'), false) AS champion_left_180d,
           coalesce(bool_or(e.event_type = 'qbr_held'), false) AS qbr_held_180d
    FROM spine s LEFT JOIN events_c e
      ON e.account_id = s.account_id AND e.occurred_at < s.reference_date
     AND e.occurred_at >= s.reference_date - 180
    GROUP BY s.reference_date, s.account_id
),
np AS (
    SELECT reference_date, account_id, CAST(score AS INTEGER) AS last_nps_score,
           CAST(reference_date - responded_at AS INTEGER) AS days_since_nps
    FROM (
        SELECT s.reference_date, s.account_id, n.score, n.responded_at,
               row_number() OVER (PARTITION BY s.reference_date, s.account_id
                                  ORDER BY n.responded_at DESC, n.response_id DESC) AS rn
        FROM spine s LEFT JOIN nps_c n
          ON n.account_id = s.account_id AND n.responded_at < s.reference_date
    ) WHERE rn = 1
),
pf AS (
    SELECT reference_date, account_id, segment, industry, country, plan, contract_term_months, has_csm,
           CAST(reference_date - signup_date AS INTEGER) AS tenure_days,
           CASE WHEN contract_term_months > 1 THEN CAST(
               CAST(signup_date + to_months(CAST(((12 * (year(reference_date) - year(signup_date))
                    + month(reference_date) - month(signup_date)
                    - CASE WHEN day(reference_date) < day(signup_date) THEN 1 ELSE 0 END)
                    // contract_term_months + 1) * contract_term_months AS INTEGER)) AS DATE)
               - reference_date AS INTEGER) END AS days_to_renewal,
           mrr_eur, seats
    FROM spine
),
lab AS (
    SELECT s.reference_date, s.account_id,
           CASE WHEN s.reference_date + 60 <= b.last_d
                THEN coalesce(s.churn_date > s.reference_date AND s.churn_date <= s.reference_date + 60, false)
           END AS churned_in_horizon,
           CASE WHEN s.reference_date + 60 <= b.last_d THEN CAST(s.reference_date + 60 AS DATE) END
               AS label_known_at
    FROM spine s, bounds b
),
store AS (
    SELECT pf.*, ew.had_downgrade_180d, ew.had_upgrade_180d,
           uw.* EXCLUDE (reference_date, account_id), lu.days_since_last_use,
           tw.* EXCLUDE (reference_date, account_id), ot.open_tickets,
           bw.* EXCLUDE (reference_date, account_id), np.last_nps_score, np.days_since_nps,
           ew.champion_left_180d, ew.qbr_held_180d, lab.churned_in_horizon, lab.label_known_at
    FROM pf
    JOIN uw USING (reference_date, account_id)
    JOIN lu USING (reference_date, account_id)
    JOIN tw USING (reference_date, account_id)
    JOIN ot USING (reference_date, account_id)
    JOIN bw USING (reference_date, account_id)
    JOIN ew USING (reference_date, account_id)
    JOIN np USING (reference_date, account_id)
    JOIN lab USING (reference_date, account_id)
)
