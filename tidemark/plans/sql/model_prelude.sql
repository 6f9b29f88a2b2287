-- Continues the store prelude: temporal split, labelled training rows and
-- the latest logged prediction per key with its outcome.
,
ldates AS (
    SELECT reference_date, row_number() OVER (ORDER BY reference_date) - 1 AS i, count(*) OVER () AS n
    FROM (SELECT DISTINCT reference_date FROM store WHERE churned_in_horizon IS NOT NULL)
),
sb AS (
    SELECT max(n) AS n_dates,
           max(reference_date) FILTER (WHERE i = greatest(1, floor(n * (1.0::DOUBLE - 0.20::DOUBLE))))
               AS test_start,
           max(reference_date) FILTER (WHERE i = greatest(1, floor(n * (1.0::DOUBLE - 0.20::DOUBLE - 0.15::DOUBLE))))
               AS validation_start
    FROM ldates
),
sa AS (
    SELECT s.reference_date, s.account_id, s.churned_in_horizon AS label,
           CASE WHEN s.reference_date < b.validation_start - 60 THEN 'train'
                WHEN s.reference_date >= b.validation_start AND s.reference_date < b.test_start - 60 THEN 'validation'
                WHEN s.reference_date >= b.test_start THEN 'test' END AS split
    FROM store s, sb b
    WHERE s.churned_in_horizon IS NOT NULL
),
sf AS (SELECT s.*, sa.split, sa.label FROM store s JOIN sa USING (reference_date, account_id)),
plat AS (
    SELECT * EXCLUDE (rn, copies), copies - 1 AS duplicates FROM (
        SELECT *, row_number() OVER (PARTITION BY model_name, account_id, reference_date
                                     ORDER BY scored_at DESC, prediction_id DESC) AS rn,
               count(*) OVER (PARTITION BY model_name, account_id, reference_date) AS copies
        FROM prediction_log
    ) WHERE rn = 1
),
so AS (
    SELECT p.model_name, p.version, p.account_id, p.reference_date, lower(trim(a.segment)) AS segment,
           p.probability, p.decision,
           coalesce(a.churn_date > p.reference_date AND a.churn_date <= p.reference_date + 60, false) AS label
    FROM plat p LEFT JOIN accounts a USING (account_id), bounds b
    WHERE p.reference_date + 60 <= b.last_d
),
oc AS (
    SELECT p.account_id, p.reference_date,
           coalesce(a.churn_date > p.reference_date AND a.churn_date <= p.reference_date + 60, false) AS churned,
           CAST(p.reference_date + 60 AS DATE) AS observed_at
    FROM (SELECT DISTINCT account_id, reference_date FROM prediction_log) p
    LEFT JOIN accounts a USING (account_id), bounds b
    WHERE p.reference_date + 60 <= b.last_d
),
evl AS (
    SELECT model_name, version, split, segment, metric,
           arg_max(value, recorded_at) AS value, arg_min(n_rows, recorded_at) AS n_rows,
           arg_max(n_positives, recorded_at) AS n_positives
    FROM evaluations GROUP BY ALL
),
prod AS (
    SELECT * EXCLUDE (rn, production_rows), production_rows FROM (
        SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY promoted_at DESC NULLS LAST, version DESC) AS rn,
               count(*) OVER (PARTITION BY model_name) AS production_rows
        FROM (SELECT DISTINCT * FROM model_versions) WHERE stage = 'production'
    ) WHERE rn = 1
),
runs AS (
    SELECT run_id, arg_max(model_name, recorded_at) AS model_name, arg_max(algorithm, recorded_at) AS algorithm,
           arg_max(status, recorded_at) AS status, arg_max(train_rows, recorded_at) AS train_rows,
           arg_max(started_at, recorded_at) AS started_at, arg_max(finished_at, recorded_at) AS finished_at,
           arg_max(metrics, recorded_at) AS metrics
    FROM training_runs GROUP BY run_id
),
vlong AS (
    UNPIVOT (
        SELECT CAST(label AS INTEGER) AS y,
               CAST(contract_term_months AS DOUBLE) AS contract_term_months, CAST(has_csm AS DOUBLE) AS has_csm,
               CAST(tenure_days AS DOUBLE) AS tenure_days, CAST(days_to_renewal AS DOUBLE) AS days_to_renewal,
               CAST(mrr_eur AS DOUBLE) AS mrr_eur, CAST(seats AS DOUBLE) AS seats,
               CAST(had_downgrade_180d AS DOUBLE) AS had_downgrade_180d, CAST(had_upgrade_180d AS DOUBLE) AS had_upgrade_180d,
               CAST(active_users_28d_avg AS DOUBLE) AS active_users_28d_avg, CAST(seat_utilisation_28d AS DOUBLE) AS seat_utilisation_28d,
               CAST(sessions_28d AS DOUBLE) AS sessions_28d, CAST(api_calls_28d AS DOUBLE) AS api_calls_28d,
               CAST(features_used_28d AS DOUBLE) AS features_used_28d, CAST(usage_trend_28d_vs_90d AS DOUBLE) AS usage_trend_28d_vs_90d,
               CAST(days_since_last_use AS DOUBLE) AS days_since_last_use, CAST(zero_usage_days_28d AS DOUBLE) AS zero_usage_days_28d,
               CAST(error_rate_28d AS DOUBLE) AS error_rate_28d, CAST(tickets_90d AS DOUBLE) AS tickets_90d,
               CAST(tickets_p1_90d AS DOUBLE) AS tickets_p1_90d, CAST(open_tickets AS DOUBLE) AS open_tickets,
               CAST(avg_resolution_hours_90d AS DOUBLE) AS avg_resolution_hours_90d, CAST(avg_satisfaction_180d AS DOUBLE) AS avg_satisfaction_180d,
               CAST(late_payments_180d AS DOUBLE) AS late_payments_180d, CAST(failed_payments_90d AS DOUBLE) AS failed_payments_90d,
               CAST(max_days_overdue_180d AS DOUBLE) AS max_days_overdue_180d, CAST(last_nps_score AS DOUBLE) AS last_nps_score,
               CAST(days_since_nps AS DOUBLE) AS days_since_nps, CAST(champion_left_180d AS DOUBLE) AS champion_left_180d,
               CAST(qbr_held_180d AS DOUBLE) AS qbr_held_180d
        FROM sf WHERE split = 'train'
    ) ON COLUMNS(* EXCLUDE (y)) INTO NAME feature VALUE value
),
vstat AS (SELECT feature, count(*) AS n, sum(y) AS pos, min(value) AS lo, max(value) AS hi FROM vlong GROUP BY feature),
vrank AS (
    SELECT feature, y, (rank() OVER w + count(*) OVER (w RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) / 2.0 AS r
    FROM vlong WINDOW w AS (PARTITION BY feature ORDER BY value)
),
vauc AS (
    SELECT feature, (sum(r) FILTER (WHERE y = 1) - any_value(pos) * (any_value(pos) + 1) / 2.0)
                    / (any_value(pos) * (any_value(n) - any_value(pos))) AS auc
    FROM vrank JOIN vstat USING (feature)
    WHERE n >= 100 AND pos > 0 AND pos < n AND lo < hi
    GROUP BY feature
),
value_screen AS (
SELECT feature, 'value' AS screen, greatest(auc, 1 - auc) AS score,
       CASE WHEN greatest(auc, 1 - auc) >= 0.95 THEN 'LEAK' ELSE 'REVIEW' END AS verdict
FROM vauc WHERE greatest(auc, 1 - auc) >= 0.90
),
mlong AS (
    UNPIVOT (
        SELECT CAST(label AS INTEGER) AS y,
               CAST(segment IS NOT NULL AS INTEGER) AS segment,
               CAST(industry IS NOT NULL AS INTEGER) AS industry,
               CAST(country IS NOT NULL AS INTEGER) AS country,
               CAST(plan IS NOT NULL AS INTEGER) AS plan,
               CAST(contract_term_months IS NOT NULL AS INTEGER) AS contract_term_months,
               CAST(has_csm IS NOT NULL AS INTEGER) AS has_csm,
               CAST(tenure_days IS NOT NULL AS INTEGER) AS tenure_days,
               CAST(days_to_renewal IS NOT NULL AS INTEGER) AS days_to_renewal,
               CAST(mrr_eur IS NOT NULL AS INTEGER) AS mrr_eur,
               CAST(seats IS NOT NULL AS INTEGER) AS seats,
               CAST(had_downgrade_180d IS NOT NULL AS INTEGER) AS had_downgrade_180d,
               CAST(had_upgrade_180d IS NOT NULL AS INTEGER) AS had_upgrade_180d,
               CAST(active_users_28d_avg IS NOT NULL AS INTEGER) AS active_users_28d_avg,
               CAST(seat_utilisation_28d IS NOT NULL AS INTEGER) AS seat_utilisation_28d,
               CAST(sessions_28d IS NOT NULL AS INTEGER) AS sessions_28d,
               CAST(api_calls_28d IS NOT NULL AS INTEGER) AS api_calls_28d,
               CAST(features_used_28d IS NOT NULL AS INTEGER) AS features_used_28d,
               CAST(usage_trend_28d_vs_90d IS NOT NULL AS INTEGER) AS usage_trend_28d_vs_90d,
               CAST(days_since_last_use IS NOT NULL AS INTEGER) AS days_since_last_use,
               CAST(zero_usage_days_28d IS NOT NULL AS INTEGER) AS zero_usage_days_28d,
               CAST(error_rate_28d IS NOT NULL AS INTEGER) AS error_rate_28d,
               CAST(tickets_90d IS NOT NULL AS INTEGER) AS tickets_90d,
               CAST(tickets_p1_90d IS NOT NULL AS INTEGER) AS tickets_p1_90d,
               CAST(open_tickets IS NOT NULL AS INTEGER) AS open_tickets,
               CAST(avg_resolution_hours_90d IS NOT NULL AS INTEGER) AS avg_resolution_hours_90d,
               CAST(avg_satisfaction_180d IS NOT NULL AS INTEGER) AS avg_satisfaction_180d,
               CAST(late_payments_180d IS NOT NULL AS INTEGER) AS late_payments_180d,
               CAST(failed_payments_90d IS NOT NULL AS INTEGER) AS failed_payments_90d,
               CAST(max_days_overdue_180d IS NOT NULL AS INTEGER) AS max_days_overdue_180d,
               CAST(last_nps_score IS NOT NULL AS INTEGER) AS last_nps_score,
               CAST(days_since_nps IS NOT NULL AS INTEGER) AS days_since_nps,
               CAST(champion_left_180d IS NOT NULL AS INTEGER) AS champion_left_180d,
               CAST(qbr_held_180d IS NOT NULL AS INTEGER) AS qbr_held_180d
        FROM sf WHERE split = 'train'
    ) ON COLUMNS(* EXCLUDE (y)) INTO NAME feature VALUE present
),
mc AS (
    SELECT feature, CAST(count(*) AS DOUBLE) AS n, CAST(sum(y) AS DOUBLE) AS pos,
           CAST(sum(present) AS DOUBLE) AS present, CAST(sum(present * y) AS DOUBLE) AS present_pos
    FROM mlong GROUP BY feature
),
m1 AS (
    SELECT *, 0.5 + 0.5 * (present_pos / pos - (present - present_pos) / (n - pos)) AS auc,
           (n - present >= 200 AND present >= 200) AS sides,
           ((pos - present_pos) / (n - present) + 1.0 / n) / (present_pos / present + 1.0 / n) AS lift
    FROM mc
    WHERE pos > 0 AND pos < n AND n >= 100 AND present > 0 AND present < n
      AND present / n <= 0.999 AND present / n >= 0.001
),
m2 AS (
    SELECT *, greatest(auc, 1 - auc) AS s, CASE WHEN sides THEN greatest(lift, 1 / lift) ELSE 1.0 END AS x FROM m1
),
m3 AS (
    SELECT *, greatest(CASE WHEN s >= 0.80 THEN 2 WHEN s >= 0.70 THEN 1 ELSE 0 END,
                       CASE WHEN sides AND x >= 8 THEN 2 WHEN sides AND x >= 3 THEN 1 ELSE 0 END) AS level
    FROM m2
),
missing_screen AS (
SELECT feature, 'missingness' AS screen, greatest(s, least(1.0, 0.5 + 0.05 * x)) AS score,
       CASE WHEN level = 2 THEN 'LEAK' ELSE 'REVIEW' END AS verdict, (n - present) / n AS missing_rate
FROM m3 WHERE level > 0
),
plong AS (
    UNPIVOT (
        SELECT split,
               CAST(contract_term_months AS DOUBLE) AS contract_term_months, CAST(has_csm AS DOUBLE) AS has_csm,
               CAST(tenure_days AS DOUBLE) AS tenure_days, CAST(days_to_renewal AS DOUBLE) AS days_to_renewal,
               CAST(mrr_eur AS DOUBLE) AS mrr_eur, CAST(seats AS DOUBLE) AS seats,
               CAST(had_downgrade_180d AS DOUBLE) AS had_downgrade_180d, CAST(had_upgrade_180d AS DOUBLE) AS had_upgrade_180d,
               CAST(active_users_28d_avg AS DOUBLE) AS active_users_28d_avg, CAST(seat_utilisation_28d AS DOUBLE) AS seat_utilisation_28d,
               CAST(sessions_28d AS DOUBLE) AS sessions_28d, CAST(api_calls_28d AS DOUBLE) AS api_calls_28d,
               CAST(features_used_28d AS DOUBLE) AS features_used_28d, CAST(usage_trend_28d_vs_90d AS DOUBLE) AS usage_trend_28d_vs_90d,
               CAST(days_since_last_use AS DOUBLE) AS days_since_last_use, CAST(zero_usage_days_28d AS DOUBLE) AS zero_usage_days_28d,
               CAST(error_rate_28d AS DOUBLE) AS error_rate_28d, CAST(tickets_90d AS DOUBLE) AS tickets_90d,
               CAST(tickets_p1_90d AS DOUBLE) AS tickets_p1_90d, CAST(open_tickets AS DOUBLE) AS open_tickets,
               CAST(avg_resolution_hours_90d AS DOUBLE) AS avg_resolution_hours_90d, CAST(avg_satisfaction_180d AS DOUBLE) AS avg_satisfaction_180d,
               CAST(late_payments_180d AS DOUBLE) AS late_payments_180d, CAST(failed_payments_90d AS DOUBLE) AS failed_payments_90d,
               CAST(max_days_overdue_180d AS DOUBLE) AS max_days_overdue_180d, CAST(last_nps_score AS DOUBLE) AS last_nps_score,
               CAST(days_since_nps AS DOUBLE) AS days_since_nps, CAST(champion_left_180d AS DOUBLE) AS champion_left_180d,
               CAST(qbr_held_180d AS DOUBLE) AS qbr_held_180d
        FROM sf WHERE split IN ('train', 'test')
    ) ON COLUMNS(* EXCLUDE (split)) INTO NAME feature VALUE value
),
pe AS (
    SELECT feature,
           list_sort(list_distinct(quantile_cont(value, [0.0, 0.1, 0.2, 0.30000000000000004, 0.4, 0.5,
               0.6000000000000001, 0.7000000000000001, 0.8, 0.9, 1.0]))) AS edges,
           count(*) AS bn
    FROM plong WHERE split = 'train' GROUP BY feature
),
pcn AS (SELECT feature, count(*) AS cn FROM plong WHERE split = 'test' GROUP BY feature),
pb AS (
    SELECT p.feature, p.split, 1 + len(list_filter(e.edges[2:len(e.edges) - 1], lambda x: x <= p.value)) AS bin
    FROM plong p JOIN pe e USING (feature)
),
pall AS (SELECT feature, unnest(generate_series(1, len(edges) - 1)) AS bin FROM pe),
pcnt AS (SELECT feature, bin, count(*) FILTER (WHERE split = 'train') AS b, count(*) FILTER (WHERE split = 'test') AS c FROM pb GROUP BY ALL),
ps AS (
    SELECT a.feature,
           sum((coalesce(c, 0) / cn + 1e-6 - (coalesce(b, 0) / bn + 1e-6))
               * ln((coalesce(c, 0) / cn + 1e-6) / (coalesce(b, 0) / bn + 1e-6))) AS psi
    FROM pall a LEFT JOIN pcnt USING (feature, bin) JOIN pe USING (feature) JOIN pcn USING (feature)
    GROUP BY a.feature
),
psi_num AS (
SELECT feature, CASE WHEN len(edges) < 3 THEN 0.0 ELSE psi END AS psi, bn AS baseline_n, cn AS current_n,
       CASE WHEN len(edges) < 3 THEN 'constant in the baseline' ELSE (len(edges) - 1) || ' bins' END AS detail
FROM pe JOIN pcn USING (feature) LEFT JOIN ps USING (feature)
WHERE bn >= 50 AND cn >= 50
),
pc AS (
    SELECT 'segment' AS feature, segment AS value, split FROM sf WHERE split IN ('train', 'test')
    UNION ALL SELECT 'industry', industry, split FROM sf WHERE split IN ('train', 'test')
    UNION ALL SELECT 'country', country, split FROM sf WHERE split IN ('train', 'test')
    UNION ALL SELECT 'plan', plan, split FROM sf WHERE split IN ('train', 'test')
),
pcat_n AS (SELECT feature, count(*) FILTER (WHERE split = 'train') AS bn, count(*) FILTER (WHERE split = 'test') AS cn FROM pc GROUP BY feature),
pcat_v AS (SELECT feature, value, count(*) FILTER (WHERE split = 'train') AS b, count(*) FILTER (WHERE split = 'test') AS c FROM pc GROUP BY ALL),
psi_cat AS (
SELECT feature, sum((c / cn + 1e-6 - (b / bn + 1e-6)) * ln((c / cn + 1e-6) / (b / bn + 1e-6))) AS psi,
       any_value(bn) AS baseline_n, any_value(cn) AS current_n, CAST(count(*) AS INTEGER) AS categories
FROM pcat_v JOIN pcat_n USING (feature) WHERE bn >= 50 AND cn >= 50 GROUP BY feature
)
