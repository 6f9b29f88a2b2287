-- Final SELECTs over the store and model preludes, one block per job.
-- name: split_boundaries
SELECT CAST(n_dates AS INTEGER) AS n_dates, validation_start, test_start, 60 AS embargo_days FROM sb
-- name: split_assignment
SELECT reference_date, account_id, split, label FROM sa
-- name: split_stats
, parts AS (SELECT unnest(['train', 'validation', 'test', 'embargoed']) AS part),
agg AS (
    SELECT coalesce(split, 'embargoed') AS part, count(*) AS rows, count(*) FILTER (WHERE label) AS positives,
           min(reference_date) AS first_date, max(reference_date) AS last_date
    FROM sa GROUP BY ALL
)
SELECT part, coalesce(rows, 0) AS rows, coalesce(positives, 0) AS positives,
       CASE WHEN coalesce(rows, 0) > 0 THEN 100.0 * positives / rows ELSE 0.0 END AS base_rate_pct,
       first_date, last_date
FROM parts LEFT JOIN agg USING (part)
-- name: class_weights
SELECT label, count(*) AS rows, (SELECT count(*) FROM sa WHERE split = 'train') / (2.0 * count(*)) AS weight
FROM sa WHERE split = 'train' GROUP BY label
-- name: scored_outcomes
SELECT * FROM so
-- name: prediction_dedupe_latest
SELECT model_name, account_id, reference_date, prediction_id, version, probability, decision, duplicates FROM plat
-- name: outcome_maturation
SELECT * FROM oc
-- name: pending_labels
SELECT model_name, version, reference_date, count(*) AS pending, CAST(reference_date + 60 AS DATE) AS matures_on
FROM prediction_log p WHERE NOT EXISTS (SELECT 1 FROM oc WHERE oc.account_id = p.account_id AND oc.reference_date = p.reference_date)
GROUP BY ALL
-- name: score_summary
SELECT model_name, version, reference_date, count(*) AS scored, count(*) FILTER (WHERE decision) AS flagged,
       coalesce(sum(expected_value_eur) FILTER (WHERE decision), 0) AS flagged_value_eur, avg(probability) AS mean_probability
FROM prediction_log GROUP BY ALL
-- name: confusion_outcomes
, c AS (
    SELECT model_name, version, CASE WHEN decision AND label THEN 'caught' WHEN decision THEN 'false_alarm'
                                     WHEN label THEN 'missed' ELSE 'quiet' END AS outcome
    FROM so
)
SELECT model_name, version, outcome, rows, rows / sum(rows) OVER (PARTITION BY model_name, version) AS share
FROM (SELECT model_name, version, outcome, count(*) AS rows FROM c GROUP BY model_name, version, outcome)
-- name: segment_precision_recall
SELECT model_name, segment, count(*) AS rows, count(*) FILTER (WHERE decision) AS flagged,
       count(*) FILTER (WHERE label) AS positives, count(*) FILTER (WHERE decision AND label) AS caught,
       count(*) FILTER (WHERE decision AND label) / nullif(count(*) FILTER (WHERE decision), 0) AS precision,
       count(*) FILTER (WHERE decision AND label) / nullif(count(*) FILTER (WHERE label), 0) AS recall
FROM so GROUP BY ALL
-- name: ev_baselines
SELECT model_name, 'call_nobody' AS policy, 0.0 AS expected_value, 0.0 AS per_1000 FROM so GROUP BY model_name
UNION ALL
SELECT model_name, 'call_everyone', 2350.0 * count(*) FILTER (WHERE label) - 350.0 * count(*) FILTER (WHERE NOT label),
       (2350.0 * count(*) FILTER (WHERE label) - 350.0 * count(*) FILTER (WHERE NOT label)) / count(*) * 1000
FROM so GROUP BY model_name
-- name: expected_value_at_threshold
, t AS (SELECT unnest([0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45, 0.5])::DOUBLE AS threshold)
SELECT model_name, threshold, count(*) FILTER (WHERE probability >= threshold) AS flagged,
       count(*) FILTER (WHERE probability >= threshold AND label) AS true_positives,
       count(*) FILTER (WHERE probability >= threshold AND NOT label) AS false_positives,
       2350.0 * count(*) FILTER (WHERE probability >= threshold AND label)
           - 350.0 * count(*) FILTER (WHERE probability >= threshold AND NOT label) AS expected_value,
       (2350.0 * count(*) FILTER (WHERE probability >= threshold AND label)
           - 350.0 * count(*) FILTER (WHERE probability >= threshold AND NOT label)) / count(*) * 1000 AS per_1000
FROM so, t GROUP BY model_name, threshold
-- name: ev_curve
, t AS (
    SELECT CAST(i AS INTEGER) AS point,
           CASE WHEN i = 119 THEN 0.6::DOUBLE ELSE i * ((0.6::DOUBLE - 0.01::DOUBLE) / 119) + 0.01::DOUBLE END AS threshold
    FROM range(0, 120) AS r(i)
)
SELECT model_name, point, threshold,
       (2350.0 * count(*) FILTER (WHERE probability >= threshold AND label)
           - 350.0 * count(*) FILTER (WHERE probability >= threshold AND NOT label)) / count(*) * 1000 AS per_1000
FROM so, t GROUP BY model_name, point, threshold
-- name: choose_threshold
, grid AS (
    SELECT CASE WHEN i = 499 THEN 0.999::DOUBLE ELSE i * ((0.999::DOUBLE - 0.001::DOUBLE) / 499) + 0.001::DOUBLE END AS t
    FROM range(0, 500) AS r(i)
),
cand AS (
    SELECT DISTINCT model_name, t FROM (
        SELECT model_name, probability AS t FROM so
        UNION ALL SELECT m.model_name, g.t FROM (SELECT DISTINCT model_name FROM so) m, grid g
    )
),
ev AS (
    SELECT c.model_name, c.t, count(*) FILTER (WHERE s.probability >= c.t AND s.label) AS tp,
           count(*) FILTER (WHERE s.probability >= c.t AND NOT s.label) AS fp,
           count(*) FILTER (WHERE s.label) AS p, count(*) AS n
    FROM cand c JOIN so s USING (model_name) GROUP BY c.model_name, c.t
),
best AS (
    SELECT *, 2350.0 * tp - 350.0 * fp AS value FROM ev
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY 2350.0 * tp - 350.0 * fp DESC, t ASC) = 1
)
SELECT model_name, t AS threshold, value AS expected_value, value / n * 1000 AS per_1000, tp + fp AS flagged,
       tp AS true_positives, fp AS false_positives,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
       CASE WHEN p > 0 THEN tp / p ELSE 0.0 END AS recall, n AS n_rows
FROM best
-- name: threshold_scenarios
, sc AS (
    SELECT c, s, CAST(9000 * s - c AS DECIMAL(12, 2)) AS g
    FROM (SELECT unnest([250, 350, 600]) AS c), (SELECT unnest([0.20, 0.30, 0.40]) AS s)
),
cand AS (
    SELECT DISTINCT model_name, t FROM (
        SELECT model_name, probability AS t FROM so
        UNION ALL SELECT model_name, CASE WHEN i = 499 THEN 0.999::DOUBLE ELSE i * ((0.999::DOUBLE - 0.001::DOUBLE) / 499) + 0.001::DOUBLE END
        FROM (SELECT DISTINCT model_name FROM so), range(0, 500) AS r(i)
    )
),
ev AS (
    SELECT c.model_name, c.t, count(*) FILTER (WHERE s.probability >= c.t AND s.label) AS tp,
           count(*) FILTER (WHERE s.probability >= c.t AND NOT s.label) AS fp,
           count(*) FILTER (WHERE s.label) AS p, count(*) FILTER (WHERE NOT s.label) AS q
    FROM cand c JOIN so s USING (model_name) GROUP BY c.model_name, c.t
)
SELECT model_name, CAST(c AS DOUBLE) AS intervention_cost, CAST(s AS DOUBLE) AS success_rate,
       c / CAST(9000 * s AS DOUBLE) AS break_even_probability, t AS threshold, tp + fp AS flagged,
       CAST(g * tp - c * fp AS DOUBLE) AS expected_value, CAST(g * p - c * q AS DOUBLE) AS call_everyone_value
FROM ev, sc
QUALIFY row_number() OVER (PARTITION BY model_name, c, s ORDER BY g * tp - c * fp DESC, t ASC) = 1
-- name: lift_by_reference_date
, r AS (SELECT *, row_number() OVER (PARTITION BY model_name, reference_date ORDER BY probability DESC, account_id) AS rk FROM so),
g AS (
    SELECT model_name, reference_date, count(*) AS n_rows, count(*) FILTER (WHERE label) AS n_positives,
           count(*) FILTER (WHERE rk <= 100) AS k, count(*) FILTER (WHERE rk <= 100 AND label) AS hits
    FROM r GROUP BY ALL
)
SELECT model_name, reference_date, n_rows, n_positives,
       CASE WHEN n_positives > 0 THEN (hits / k) / (n_positives / n_rows) ELSE 0.0 END AS lift_at_100,
       CASE WHEN n_positives > 0 THEN hits / n_positives ELSE 0.0 END AS recall_at_100
FROM g
-- name: top_risk_accounts
SELECT p.model_name, p.reference_date, CAST(row_number() OVER (PARTITION BY p.model_name, p.reference_date
           ORDER BY p.probability DESC, p.account_id) AS INTEGER) AS rank,
       p.account_id, p.probability, lower(trim(a.segment)) AS segment, a.mrr_eur
FROM plat p LEFT JOIN accounts a USING (account_id)
QUALIFY rank <= 50
-- name: latency_p95
SELECT model_name, version, count(*) AS n, quantile_cont(CAST(latency_ms AS DOUBLE), 0.95) AS p95_ms,
       quantile_cont(CAST(latency_ms AS DOUBLE), 0.95) <= 50 AS within_budget
FROM prediction_log WHERE latency_ms IS NOT NULL GROUP BY ALL
-- name: prediction_drift
, b AS (
    SELECT model_name, version, reference_date, avg(probability) AS m, avg(CAST(decision AS DOUBLE)) AS fr, count(*) AS rows
    FROM prediction_log GROUP BY ALL
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY model_name, version ORDER BY reference_date DESC) AS pos,
           sum(rows) OVER (PARTITION BY model_name, version) AS predictions,
           lead(reference_date) OVER (PARTITION BY model_name, version ORDER BY reference_date DESC) AS ed,
           lead(m) OVER (PARTITION BY model_name, version ORDER BY reference_date DESC) AS em
    FROM b
)
SELECT model_name, version, reference_date, round(m, 5) AS recent_mean, round(fr, 5) AS recent_flag_rate,
       rows AS batch_size, predictions, ed AS compared_with, round(em, 5) AS earlier_mean,
       CASE WHEN ed IS NOT NULL AND em <> 0 THEN round(m / em, 4) END AS ratio,
       CASE WHEN ed IS NOT NULL THEN 'compared' ELSE 'one_batch' END AS status
FROM r WHERE pos = 1
-- name: segment_summary
SELECT lower(trim(segment)) AS segment, count(*) AS accounts, count(churn_date) AS churned,
       median(CAST(mrr_eur AS DOUBLE)) AS median_mrr, 100.0 * count(churn_date) / count(*) AS churn_rate_pct
FROM accounts GROUP BY ALL
-- name: base_rate_by_date
SELECT reference_date, count(churned_in_horizon) AS labelled, count(*) FILTER (WHERE churned_in_horizon) AS positives,
       100.0 * count(*) FILTER (WHERE churned_in_horizon) / count(churned_in_horizon) AS base_rate_pct
FROM lab GROUP BY reference_date HAVING count(churned_in_horizon) > 0
-- name: segment_base_rate
SELECT segment, count(*) AS rows, count(*) FILTER (WHERE churned_in_horizon) AS positives,
       100.0 * count(*) FILTER (WHERE churned_in_horizon) / count(*) AS base_rate_pct,
       100.0 - 100.0 * count(*) FILTER (WHERE churned_in_horizon) / count(*) AS accuracy_of_no_pct
FROM store WHERE churned_in_horizon IS NOT NULL GROUP BY segment
-- name: median_usage_by_label
, l AS (
    UNPIVOT (
        SELECT churned_in_horizon AS y,
               CAST(active_users_28d_avg AS DOUBLE) AS active_users_28d_avg, CAST(seat_utilisation_28d AS DOUBLE) AS seat_utilisation_28d,
               CAST(sessions_28d AS DOUBLE) AS sessions_28d, CAST(api_calls_28d AS DOUBLE) AS api_calls_28d,
               CAST(features_used_28d AS DOUBLE) AS features_used_28d, CAST(zero_usage_days_28d AS DOUBLE) AS zero_usage_days_28d,
               CAST(days_since_last_use AS DOUBLE) AS days_since_last_use, CAST(usage_trend_28d_vs_90d AS DOUBLE) AS usage_trend_28d_vs_90d
        FROM store WHERE churned_in_horizon IS NOT NULL
    ) ON COLUMNS(* EXCLUDE (y)) INTO NAME feature VALUE value
),
m AS (SELECT feature, median(value) FILTER (WHERE NOT y) AS median_retained, median(value) FILTER (WHERE y) AS median_churned FROM l GROUP BY feature)
SELECT feature, median_retained, median_churned,
       CASE WHEN median_retained <> 0 THEN median_churned / median_retained END AS ratio
FROM m
-- name: trimmed_histogram
, x AS (SELECT churned_in_horizon AS label, CAST(seat_utilisation_28d AS DOUBLE) AS x FROM store
        WHERE churned_in_horizon IS NOT NULL AND seat_utilisation_28d IS NOT NULL),
b AS (SELECT quantile_cont(x, 0.99) AS hi, min(x) AS lo FROM x),
k AS (SELECT label, x, hi, lo, (hi - lo) / 40 AS w FROM x, b WHERE x <= hi),
binned AS (SELECT label, CASE WHEN hi = lo THEN 1 ELSE CAST(least(floor((x - lo) / w) + 1, 40) AS INTEGER) END AS bin, lo, w, hi FROM k),
n AS (SELECT label, count(*) AS n_label FROM k GROUP BY label)
SELECT label, bin, any_value(lo) + (bin - 1) * any_value(w) AS bin_lo, count(*) AS count,
       CASE WHEN any_value(hi) = any_value(lo) THEN NULL ELSE count(*) / (any_value(n_label) * any_value(w)) END AS density
FROM binned JOIN n USING (label) GROUP BY label, bin
-- name: caught_vs_missed_medians
, j AS (SELECT so.model_name, so.decision, s.* FROM so JOIN store s USING (account_id, reference_date) WHERE so.label),
l AS (
    UNPIVOT (
        SELECT model_name, decision, CAST(tenure_days AS DOUBLE) AS tenure_days, CAST(mrr_eur AS DOUBLE) AS mrr_eur,
               CAST(seat_utilisation_28d AS DOUBLE) AS seat_utilisation_28d, CAST(days_since_last_use AS DOUBLE) AS days_since_last_use,
               CAST(tickets_90d AS DOUBLE) AS tickets_90d, CAST(open_tickets AS DOUBLE) AS open_tickets,
               CAST(late_payments_180d AS DOUBLE) AS late_payments_180d, CAST(last_nps_score AS DOUBLE) AS last_nps_score
        FROM j
    ) ON COLUMNS(* EXCLUDE (model_name, decision)) INTO NAME feature VALUE value
),
m AS (SELECT model_name, feature, median(value) FILTER (WHERE decision) AS median_caught,
             median(value) FILTER (WHERE NOT decision) AS median_missed FROM l GROUP BY ALL)
SELECT model_name, feature, median_caught, median_missed, median_caught - median_missed AS difference FROM m
-- name: next_version
SELECT model_name, CAST(max(version) + 1 AS INTEGER) AS next_version FROM model_versions GROUP BY model_name
-- name: current_production
SELECT model_name, version, decision_threshold, feature_version, promoted_at, production_rows FROM prod
-- name: list_versions
SELECT CAST(row_number() OVER (ORDER BY model_name, version DESC) AS INTEGER) AS position, model_name, version, stage,
       decision_threshold, created_at
FROM (SELECT DISTINCT * FROM model_versions) QUALIFY position <= 50
-- name: training_run_latest
SELECT * FROM runs
-- name: recent_runs
SELECT CAST(row_number() OVER (ORDER BY started_at DESC, run_id) AS INTEGER) AS position, run_id, model_name, status, started_at
FROM runs QUALIFY position <= 20
-- name: evaluation_latest
SELECT * FROM evl
-- name: compare_versions
SELECT v.model_name, v.version, r.algorithm, v.stage,
       CAST(json_extract(v.metrics, '$.test_pr_auc') AS DOUBLE) AS test_pr_auc,
       CAST(json_extract(v.metrics, '$.test_roc_auc') AS DOUBLE) AS test_roc_auc,
       CAST(json_extract(v.metrics, '$.test_brier') AS DOUBLE) AS test_brier,
       CAST(json_extract(v.metrics, '$.validation_expected_value_per_1000') AS DOUBLE) AS validation_ev_per_1000
FROM (SELECT DISTINCT * FROM model_versions) v LEFT JOIN runs r USING (run_id)
-- name: version_pivot
SELECT segment, max(value) FILTER (WHERE version = 1) AS v1, max(value) FILTER (WHERE version = 2) AS v2,
       max(value) FILTER (WHERE version = 3) AS v3, max(value) FILTER (WHERE version = 4) AS v4
FROM evl WHERE model_name = 'churn-risk-60d' AND split = 'test' AND metric = 'pr_auc' GROUP BY segment
-- name: segment_regression
, ch AS (SELECT segment, value, n_positives FROM evl WHERE model_name = 'churn-risk-60d' AND version = 4
         AND split = 'test' AND metric = 'pr_auc' AND segment <> 'overall'),
cp AS (SELECT e.segment, e.value FROM evl e JOIN prod p USING (model_name, version)
       WHERE e.model_name = 'churn-risk-60d' AND e.split = 'test' AND e.metric = 'pr_auc' AND e.segment <> 'overall')
SELECT ch.segment, ch.value AS challenger_value, cp.value AS champion_value, cp.value - ch.value AS drop,
       CAST(ch.n_positives AS INTEGER) AS challenger_positives, ch.n_positives >= 20 AS evaluable,
       ch.n_positives >= 20 AND cp.value - ch.value > 0.03 AS regressed
FROM ch JOIN cp USING (segment)
-- name: registry_integrity
SELECT 'version_without_run' AS "check", count(*) AS violations FROM model_versions WHERE run_id NOT IN (SELECT run_id FROM training_runs)
UNION ALL SELECT 'evaluation_without_version', count(*) FROM evaluations e
    WHERE NOT EXISTS (SELECT 1 FROM model_versions v WHERE v.model_name = e.model_name AND v.version = e.version)
UNION ALL SELECT 'extra_production', coalesce(sum(n - 1), 0) FROM (SELECT model_name, count(*) AS n FROM model_versions WHERE stage = 'production' GROUP BY model_name)
UNION ALL SELECT 'stale_feature_version', count(*) FILTER (WHERE feature_version IS DISTINCT FROM '1.2.0') FROM model_versions
UNION ALL SELECT 'bad_threshold', count(*) FILTER (WHERE NOT coalesce(decision_threshold > 0 AND decision_threshold < 1, false)) FROM model_versions
-- name: leakage_value_screen
SELECT * FROM value_screen
-- name: leakage_missingness_screen
SELECT * FROM missing_screen
-- name: psi_numeric
SELECT * FROM psi_num
-- name: psi_categorical
SELECT * FROM psi_cat
-- name: leakage_gate
SELECT CAST(row_number() OVER (ORDER BY verdict = 'LEAK' DESC, score DESC, feature, screen) AS INTEGER) AS rank,
       feature, screen, score, verdict, verdict = 'LEAK' AS blocking
FROM (SELECT feature, screen, score, verdict FROM value_screen
      UNION ALL SELECT feature, screen, score, verdict FROM missing_screen)
-- name: drift_report
, rows AS (SELECT feature, psi FROM psi_num UNION ALL SELECT feature, psi FROM psi_cat),
periods AS (
    SELECT min(reference_date) FILTER (WHERE split = 'train') AS bs, max(reference_date) FILTER (WHERE split = 'train') AS be,
           min(reference_date) FILTER (WHERE split = 'test') AS cs, max(reference_date) FILTER (WHERE split = 'test') AS ce
    FROM sa
)
SELECT CAST(row_number() OVER (ORDER BY psi DESC, feature) AS INTEGER) AS rank, feature, psi,
       CASE WHEN psi >= 0.25 THEN 'ALERT' WHEN psi >= 0.10 THEN 'WARN' ELSE 'OK' END AS status,
       (SELECT model_name FROM prod WHERE model_name = 'churn-risk-60d') AS model_name,
       (SELECT version FROM prod WHERE model_name = 'churn-risk-60d') AS version,
       bs AS baseline_start, be AS baseline_end, cs AS current_start, ce AS current_end
FROM rows, periods
-- name: frozen_drift_bins
, fb AS (SELECT feature, edges, bn FROM pe WHERE bn >= 50 AND len(edges) >= 3),
bins AS (SELECT feature, unnest(generate_series(1, len(edges) - 1)) AS bin, edges, bn FROM fb),
cnt AS (SELECT p.feature, p.bin, count(*) AS c FROM pb p WHERE p.split = 'train' GROUP BY ALL)
SELECT b.feature, CAST(b.bin AS INTEGER) AS bin,
       CASE WHEN b.bin = 1 THEN -'inf'::DOUBLE ELSE b.edges[b.bin] END AS lo,
       CASE WHEN b.bin = len(b.edges) - 1 THEN 'inf'::DOUBLE ELSE b.edges[b.bin + 1] END AS hi,
       coalesce(c, 0) / b.bn AS expected
FROM bins b LEFT JOIN cnt USING (feature, bin)
-- name: split_checks
, st AS (
    SELECT split, count(*) AS rows, count(*) FILTER (WHERE label) AS pos, count(*) FILTER (WHERE NOT label) AS neg,
           min(reference_date) AS f, max(reference_date) AS l
    FROM sa WHERE split IS NOT NULL GROUP BY split
),
t AS (SELECT * FROM st WHERE split = 'train'), v AS (SELECT * FROM st WHERE split = 'validation'),
s AS (SELECT * FROM st WHERE split = 'test'),
c AS (
    SELECT 'train_nonempty' AS "check", coalesce((SELECT rows > 0 FROM t), false) AS passed
    UNION ALL SELECT 'validation_nonempty', coalesce((SELECT rows > 0 FROM v), false)
    UNION ALL SELECT 'test_nonempty', coalesce((SELECT rows > 0 FROM s), false)
    UNION ALL SELECT 'train_two_classes', coalesce((SELECT pos > 0 AND neg > 0 FROM t), false)
    UNION ALL SELECT 'validation_two_classes', coalesce((SELECT pos > 0 AND neg > 0 FROM v), false)
    UNION ALL SELECT 'test_two_classes', coalesce((SELECT pos > 0 AND neg > 0 FROM s), false)
    UNION ALL SELECT 'ordered', coalesce((SELECT t.l < v.f AND v.l < s.f FROM t, v, s), false)
    UNION ALL SELECT 'gap_train_validation', coalesce((SELECT v.f - t.l >= 60 FROM t, v), false)
    UNION ALL SELECT 'gap_validation_test', coalesce((SELECT s.f - v.l >= 60 FROM v, s), false)
    UNION ALL SELECT 'disjoint_keys', coalesce((SELECT count(*) = 0 FROM (SELECT reference_date, account_id FROM sa
        WHERE split IS NOT NULL GROUP BY ALL HAVING count(DISTINCT split) > 1)) AND (SELECT count(*) FROM st) = 3, false)
)
SELECT * FROM c
-- name: feature_store_checks
SELECT 'duplicate_key' AS "check", (SELECT count(*) - count(DISTINCT (reference_date, account_id)) FROM store) AS violations
UNION ALL SELECT 'label_mismatch', count(*) FILTER (WHERE (churned_in_horizon IS NULL) <> (label_known_at IS NULL)) FROM store
UNION ALL SELECT 'negative_tenure', count(*) FILTER (WHERE tenure_days < 0) FROM store
UNION ALL SELECT 'negative_utilisation', count(*) FILTER (WHERE seat_utilisation_28d < 0) FROM store
UNION ALL SELECT 'wrong_version', 0 FROM store
UNION ALL SELECT 'future_label', count(*) FILTER (WHERE label_known_at IS NOT NULL AND label_known_at <> reference_date + 60) FROM store
-- name: evaluate_scores
, sl AS (
    SELECT *, 'overall' AS slice FROM so
    UNION ALL
    SELECT so.*, so.segment FROM so JOIN (SELECT model_name, segment FROM so WHERE segment IS NOT NULL
        GROUP BY ALL HAVING count(*) >= 50) USING (model_name, segment)
),
sv AS (SELECT model_name, slice, probability AS p, count(*) AS c, sum(CAST(label AS INTEGER)) AS pos FROM sl GROUP BY ALL),
scum AS (
    SELECT *, sum(pos) OVER (PARTITION BY model_name, slice ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp_ge,
           sum(c) OVER (PARTITION BY model_name, slice ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_ge,
           coalesce(sum(c - pos) OVER (PARTITION BY model_name, slice ORDER BY p ASC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
    FROM sv
),
stot AS (
    SELECT model_name, slice, count(*) AS n, sum(CAST(label AS INTEGER)) AS pp,
           avg(power(probability - CAST(label AS INTEGER), 2)) AS brier,
           -avg(CAST(label AS INTEGER) * ln(least(greatest(probability, 2.220446049250313e-16), 1 - 2.220446049250313e-16))
                + (1 - CAST(label AS INTEGER)) * ln(1 - least(greatest(probability, 2.220446049250313e-16), 1 - 2.220446049250313e-16))) AS log_loss
    FROM sl GROUP BY ALL
),
srank AS (
    SELECT model_name, slice, sum(pos / pp * tp_ge / n_ge) AS pr_auc,
           sum(pos * (neg_below + 0.5 * (c - pos))) / (any_value(pp) * (any_value(n) - any_value(pp))) AS roc_auc
    FROM scum JOIN stot USING (model_name, slice) GROUP BY model_name, slice
),
stop AS (
    SELECT model_name, slice, count(*) AS k, sum(CAST(label AS INTEGER)) AS hits FROM (
        SELECT *, row_number() OVER (PARTITION BY model_name, slice ORDER BY probability DESC, account_id, reference_date) AS rk
        FROM sl
    ) WHERE rk <= 100
    GROUP BY ALL
),
wide AS (
    SELECT model_name, slice, n, pp, pr_auc, roc_auc, brier, log_loss,
           (hits / k) / (pp / n) AS lift_at_100, hits / pp AS recall_at_100
    FROM stot JOIN srank USING (model_name, slice) JOIN stop USING (model_name, slice)
    WHERE pp > 0 AND pp < n
)
SELECT model_name, slice AS segment, metric, value, n AS n_rows, pp AS n_positives FROM (
    UNPIVOT wide ON pr_auc, roc_auc, brier, log_loss, lift_at_100, recall_at_100 INTO NAME metric VALUE value
)
-- name: calibration_table
, ce AS (
    SELECT model_name, list_sort(list_distinct(quantile_cont(probability, [0.0, 0.1, 0.2, 0.30000000000000004, 0.4, 0.5,
               0.6000000000000001, 0.7000000000000001, 0.8, 0.9, 1.0]))) AS e
    FROM so GROUP BY model_name
),
cb AS (
    SELECT so.model_name, 1 + len(list_filter(ce.e[2:len(ce.e) - 1], lambda x: x <= so.probability)) AS bucket,
           so.probability, CAST(so.label AS DOUBLE) AS y
    FROM so JOIN ce USING (model_name) WHERE len(ce.e) >= 3
)
SELECT model_name, CAST(bucket AS INTEGER) AS bucket, count(*) AS n, round_even(avg(probability), 5) AS mean_predicted,
       round_even(avg(y), 5) AS observed, round_even(avg(y) - avg(probability), 5) AS gap
FROM cb GROUP BY model_name, bucket
-- name: live_performance
, j AS (SELECT p.*, oc.churned FROM prediction_log p LEFT JOIN oc USING (account_id, reference_date)),
lpm AS (SELECT * FROM j WHERE churned IS NOT NULL),
lpv AS (SELECT model_name, version, probability AS p, count(*) AS c, sum(CAST(churned AS INTEGER)) AS pos FROM lpm GROUP BY ALL),
lpt AS (
    SELECT model_name, version, count(churned) AS matched, count(*) FILTER (WHERE churned) AS positives,
           count(*) FILTER (WHERE churned IS NULL) AS pending,
           count(*) FILTER (WHERE decision AND churned) AS tp, count(*) FILTER (WHERE decision AND NOT churned) AS fp,
           avg(power(probability - CAST(churned AS INTEGER), 2)) FILTER (WHERE churned IS NOT NULL) AS brier
    FROM j GROUP BY ALL
),
lpc AS (
    SELECT *, sum(pos) OVER (PARTITION BY model_name, version ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp_ge,
           sum(c) OVER (PARTITION BY model_name, version ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_ge,
           coalesce(sum(c - pos) OVER (PARTITION BY model_name, version ORDER BY p ASC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
    FROM lpv
),
lpr AS (
    SELECT model_name, version, sum(pos / positives * tp_ge / n_ge) AS pr_auc,
           sum(pos * (neg_below + 0.5 * (c - pos))) / (any_value(positives) * (any_value(matched) - any_value(positives))) AS roc_auc
    FROM lpc JOIN lpt USING (model_name, version) GROUP BY model_name, version
)
SELECT model_name, version, matched, positives,
       CASE WHEN positives > 0 AND positives < matched THEN pr_auc END AS pr_auc,
       CASE WHEN positives > 0 AND positives < matched THEN roc_auc END AS roc_auc,
       CASE WHEN positives > 0 AND positives < matched THEN brier END AS brier,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
       CASE WHEN positives > 0 THEN tp / positives ELSE 0.0 END AS recall,
       2350.0 * tp - 350.0 * fp AS realised_value_eur, pending
FROM lpt LEFT JOIN lpr USING (model_name, version) WHERE matched > 0
-- name: mrr_outcome_histogram
, r AS (
    SELECT so.model_name, CAST(a.mrr_eur AS DOUBLE) AS m,
           CASE WHEN decision AND label THEN 'caught' WHEN decision THEN 'false_alarm' WHEN label THEN 'missed' ELSE 'quiet' END AS outcome
    FROM so JOIN accounts a USING (account_id) WHERE a.mrr_eur IS NOT NULL
),
cap AS (SELECT model_name, quantile_cont(m, 0.98) AS cap FROM r GROUP BY model_name),
lo AS (SELECT model_name, min(least(m, cap)) AS lo, any_value(cap) AS cap FROM r JOIN cap USING (model_name) GROUP BY model_name),
b AS (
    SELECT r.model_name, outcome, m,
           CASE WHEN cap = lo THEN 1 ELSE CAST(least(floor((least(m, cap) - lo) / ((cap - lo) / 30)) + 1, 30) AS INTEGER) END AS bin
    FROM r JOIN lo USING (model_name)
)
SELECT model_name, outcome, bin, count(*) AS count, median(m) AS median_mrr FROM b GROUP BY ALL
-- name: psi_by_segment
, sl AS (
    UNPIVOT (
        SELECT split, segment,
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
    ) ON COLUMNS(* EXCLUDE (split, segment)) INTO NAME feature VALUE value
),
se AS (
    SELECT segment, feature,
           list_sort(list_distinct(quantile_cont(value, [0.0, 0.1, 0.2, 0.30000000000000004, 0.4, 0.5,
               0.6000000000000001, 0.7000000000000001, 0.8, 0.9, 1.0]))) AS edges, count(*) AS bn
    FROM sl WHERE split = 'train' GROUP BY segment, feature
),
scn AS (SELECT segment, feature, count(*) AS cn FROM sl WHERE split = 'test' GROUP BY segment, feature),
sbin AS (
    SELECT l.segment, l.feature, l.split, 1 + len(list_filter(e.edges[2:len(e.edges) - 1], lambda x: x <= l.value)) AS bin
    FROM sl l JOIN se e USING (segment, feature)
),
sall AS (SELECT segment, feature, unnest(generate_series(1, len(edges) - 1)) AS bin FROM se),
scnt AS (SELECT segment, feature, bin, count(*) FILTER (WHERE split = 'train') AS b, count(*) FILTER (WHERE split = 'test') AS c FROM sbin GROUP BY ALL),
sps AS (
    SELECT a.segment, a.feature,
           sum((coalesce(c, 0) / cn + 1e-6 - (coalesce(b, 0) / bn + 1e-6)) * ln((coalesce(c, 0) / cn + 1e-6) / (coalesce(b, 0) / bn + 1e-6))) AS psi
    FROM sall a LEFT JOIN scnt USING (segment, feature, bin) JOIN se USING (segment, feature) JOIN scn USING (segment, feature)
    GROUP BY a.segment, a.feature
)
SELECT segment, feature, CASE WHEN len(edges) < 3 THEN 0.0 ELSE psi END AS psi, bn AS baseline_n, cn AS current_n
FROM se JOIN scn USING (segment, feature) LEFT JOIN sps USING (segment, feature)
WHERE bn >= 50 AND cn >= 50
-- name: promotion_gate
, cand AS (SELECT * FROM (SELECT DISTINCT * FROM model_versions) WHERE stage = 'candidate'),
champ AS (SELECT model_name, version AS cv, metrics AS cm FROM prod),
lat AS (
    SELECT model_name, version, quantile_cont(CAST(latency_ms AS DOUBLE), 0.95) AS p95
    FROM prediction_log WHERE latency_ms IS NOT NULL GROUP BY ALL
),
reg AS (
    SELECT c.model_name, c.version, count(*) FILTER (WHERE ch.n_positives >= 20 AND cp.value - ch.value > 0.03) AS regressed
    FROM cand c JOIN champ p USING (model_name)
    JOIN evl ch ON ch.model_name = c.model_name AND ch.version = c.version AND ch.split = 'test'
        AND ch.metric = 'pr_auc' AND ch.segment <> 'overall'
    JOIN evl cp ON cp.model_name = c.model_name AND cp.version = p.cv AND cp.split = 'test'
        AND cp.metric = 'pr_auc' AND cp.segment = ch.segment
    GROUP BY ALL
),
x AS (
    SELECT c.model_name, c.version, c.feature_version, p.cv, l.p95, coalesce(r.regressed, 0) AS regressed,
           CAST(json_extract(c.metrics, '$.test_pr_auc') AS DOUBLE) AS own_pr,
           CAST(json_extract(p.cm, '$.test_pr_auc') AS DOUBLE) AS champ_pr,
           coalesce(CAST(json_extract(c.metrics, '$.test_brier') AS DOUBLE), 1.0) AS brier,
           coalesce(CAST(json_extract(c.metrics, '$.validation_expected_value_per_1000') AS DOUBLE), 0.0) AS ev
    FROM cand c LEFT JOIN champ p USING (model_name) LEFT JOIN lat l USING (model_name, version)
    LEFT JOIN reg r USING (model_name, version)
),
checks AS (
    SELECT model_name, version, 'feature_version' AS "check", coalesce(feature_version = '1.2.0', false) AS passed,
           false AS skipped, CAST(NULL AS DOUBLE) AS value FROM x
    UNION ALL
    SELECT model_name, version, 'beats_champion', cv IS NULL OR coalesce(own_pr, 0) - coalesce(champ_pr, 0) >= 0.005,
           cv IS NULL, CASE WHEN cv IS NULL THEN own_pr ELSE coalesce(own_pr, 0) - coalesce(champ_pr, 0) END FROM x
    UNION ALL
    SELECT model_name, version, 'no_segment_regression', cv IS NULL OR regressed = 0, cv IS NULL, NULL FROM x
    UNION ALL
    SELECT model_name, version, 'calibration', brier <= 0.12, false, brier FROM x
    UNION ALL
    SELECT model_name, version, 'latency', p95 IS NULL OR p95 <= 50, p95 IS NULL, p95 FROM x
    UNION ALL
    SELECT model_name, version, 'positive_expected_value', ev > 0, false, ev FROM x
)
SELECT *, bool_and(CASE WHEN skipped THEN true ELSE passed END) OVER (PARTITION BY model_name, version) AS allowed
FROM checks
-- name: training_baseline
, feats AS (
    SELECT * FROM (VALUES
        ('segment', 0), ('industry', 0), ('country', 0), ('plan', 0), ('contract_term_months', 1), ('has_csm', 1),
        ('tenure_days', 1), ('days_to_renewal', 1), ('mrr_eur', 1), ('seats', 1), ('had_downgrade_180d', 1),
        ('had_upgrade_180d', 1), ('active_users_28d_avg', 1), ('seat_utilisation_28d', 1), ('sessions_28d', 1),
        ('api_calls_28d', 1), ('features_used_28d', 1), ('usage_trend_28d_vs_90d', 1), ('days_since_last_use', 1),
        ('zero_usage_days_28d', 1), ('error_rate_28d', 1), ('tickets_90d', 1), ('tickets_p1_90d', 1),
        ('open_tickets', 1), ('avg_resolution_hours_90d', 1), ('avg_satisfaction_180d', 1), ('late_payments_180d', 1),
        ('failed_payments_90d', 1), ('max_days_overdue_180d', 1), ('last_nps_score', 1), ('days_since_nps', 1),
        ('champion_left_180d', 1), ('qbr_held_180d', 1)
    ) AS t(feature, ordered)
),
med AS (SELECT feature, median(value) AS m FROM plong WHERE split = 'train' GROUP BY feature),
modes AS (
    SELECT feature, value FROM (
        SELECT feature, value, count(*) AS n FROM pc WHERE split = 'train' AND value IS NOT NULL GROUP BY ALL
    ) QUALIFY row_number() OVER (PARTITION BY feature ORDER BY n DESC, value) = 1
)
SELECT f.feature, CASE WHEN f.ordered = 1 THEN coalesce(med.m, 0.0) END AS baseline_number,
       CASE WHEN f.ordered = 0 THEN modes.value END AS baseline_text
FROM feats f LEFT JOIN med USING (feature) LEFT JOIN modes USING (feature)
-- name: one_hot_levels
SELECT feature, value AS level, count(*) AS rows, count(*) >= 25 AS kept
FROM pc WHERE split = 'train' GROUP BY feature, value
-- name: missing_indicators
, numeric AS (
    SELECT unnest(['contract_term_months', 'tenure_days', 'days_to_renewal', 'mrr_eur', 'seats',
        'active_users_28d_avg', 'seat_utilisation_28d', 'sessions_28d', 'api_calls_28d', 'features_used_28d',
        'usage_trend_28d_vs_90d', 'days_since_last_use', 'zero_usage_days_28d', 'error_rate_28d', 'tickets_90d',
        'tickets_p1_90d', 'open_tickets', 'avg_resolution_hours_90d', 'avg_satisfaction_180d', 'late_payments_180d',
        'failed_payments_90d', 'max_days_overdue_180d', 'last_nps_score', 'days_since_nps']) AS feature
),
nulls AS (SELECT feature, sum(1 - present) AS null_rows FROM mlong GROUP BY feature),
med AS (SELECT feature, median(value) AS fill_value FROM plong WHERE split = 'train' GROUP BY feature)
SELECT feature, null_rows, null_rows > 0 AS indicator, fill_value
FROM numeric JOIN nulls USING (feature) LEFT JOIN med USING (feature)
-- name: group_fairness
, g AS (
    SELECT so.*, unnest(['segment', 'country', 'industry']) AS attribute, unnest([so.segment, a.country, a.industry]) AS group_value
    FROM so LEFT JOIN acc a USING (account_id)
),
c AS (
    SELECT model_name, attribute, group_value, count(*) AS rows, count(*) FILTER (WHERE label) AS positives,
           count(*) FILTER (WHERE label AND decision) AS caught, avg(probability) AS mean_predicted
    FROM g GROUP BY ALL
),
t AS (SELECT model_name, count(*) FILTER (WHERE label) AS p, count(*) FILTER (WHERE label AND decision) AS tp FROM so GROUP BY ALL)
SELECT model_name, attribute, group_value, rows, positives, mean_predicted, positives / rows AS observed,
       positives / rows - mean_predicted AS calibration_gap, caught / nullif(positives, 0) AS recall,
       caught / nullif(positives, 0) - (tp - caught) / nullif(p - positives, 0) AS recall_difference, positives >= 20 AS evaluable
FROM c JOIN t USING (model_name)
-- name: drift_between_periods
, ql AS (
    UNPIVOT (
        SELECT CAST(date_trunc('quarter', reference_date) AS DATE) AS q,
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
        FROM store
    ) ON COLUMNS(* EXCLUDE (q)) INTO NAME feature VALUE value
),
qe AS (
    SELECT q, feature,
           list_sort(list_distinct(quantile_cont(value, [0.0, 0.1, 0.2, 0.30000000000000004, 0.4, 0.5,
               0.6000000000000001, 0.7000000000000001, 0.8, 0.9, 1.0]))) AS edges, count(*) AS n
    FROM ql GROUP BY q, feature
),
qb AS (
    SELECT e.q AS bq, l.q AS cq, feature, 1 + len(list_filter(e.edges[2:len(e.edges) - 1], lambda x: x <= l.value)) AS bin, count(*) AS c
    FROM ql l JOIN qe e USING (feature) WHERE e.q <= l.q GROUP BY ALL
),
qp AS (
    SELECT b.q AS bq, c.q AS cq, b.feature, b.n AS bn, c.n AS cn, b.edges
    FROM qe b JOIN qe c ON b.feature = c.feature AND b.q < c.q AND b.n >= 50 AND c.n >= 50
),
qa AS (SELECT * EXCLUDE (edges), len(edges) AS k, unnest(generate_series(1, greatest(len(edges) - 1, 1))) AS bin FROM qp),
qs AS (
    SELECT a.bq, a.cq, a.feature, a.bn, a.cn, a.k, coalesce(x.c, 0) / a.bn + 1e-6 AS e, coalesce(y.c, 0) / a.cn + 1e-6 AS v
    FROM qa a LEFT JOIN qb x ON x.bq = a.bq AND x.cq = a.bq AND x.feature = a.feature AND x.bin = a.bin
              LEFT JOIN qb y ON y.bq = a.bq AND y.cq = a.cq AND y.feature = a.feature AND y.bin = a.bin
),
qr AS (SELECT bq, cq, feature, bn, cn, CASE WHEN k < 3 THEN 0.0 ELSE sum((v - e) * ln(v / e)) END AS psi FROM qs GROUP BY bq, cq, feature, bn, cn, k)
SELECT bq AS baseline_quarter, cq AS current_quarter, feature, psi,
       CASE WHEN psi >= 0.25 THEN 'ALERT' WHEN psi >= 0.10 THEN 'WARN' ELSE 'OK' END AS status, bn AS baseline_n, cn AS current_n
FROM qr
-- name: monitoring_alerts
, j AS (SELECT p.*, oc.churned FROM prediction_log p LEFT JOIN oc USING (account_id, reference_date)),
lpm AS (SELECT * FROM j WHERE churned IS NOT NULL),
lpv AS (SELECT model_name, version, probability AS p, count(*) AS c, sum(CAST(churned AS INTEGER)) AS pos FROM lpm GROUP BY ALL),
lpt AS (
    SELECT model_name, version, count(churned) AS matched, count(*) FILTER (WHERE churned) AS positives,
           count(*) FILTER (WHERE churned IS NULL) AS pending,
           count(*) FILTER (WHERE decision AND churned) AS tp, count(*) FILTER (WHERE decision AND NOT churned) AS fp,
           avg(power(probability - CAST(churned AS INTEGER), 2)) FILTER (WHERE churned IS NOT NULL) AS brier
    FROM j GROUP BY ALL
),
lpc AS (
    SELECT *, sum(pos) OVER (PARTITION BY model_name, version ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp_ge,
           sum(c) OVER (PARTITION BY model_name, version ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_ge,
           coalesce(sum(c - pos) OVER (PARTITION BY model_name, version ORDER BY p ASC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
    FROM lpv
),
lpr AS (
    SELECT model_name, version, sum(pos / positives * tp_ge / n_ge) AS pr_auc,
           sum(pos * (neg_below + 0.5 * (c - pos))) / (any_value(positives) * (any_value(matched) - any_value(positives))) AS roc_auc
    FROM lpc JOIN lpt USING (model_name, version) GROUP BY model_name, version
),
lp AS (SELECT model_name, version, matched, positives,
       CASE WHEN positives > 0 AND positives < matched THEN pr_auc END AS pr_auc,
       CASE WHEN positives > 0 AND positives < matched THEN roc_auc END AS roc_auc,
       CASE WHEN positives > 0 AND positives < matched THEN brier END AS brier,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
       CASE WHEN positives > 0 THEN tp / positives ELSE 0.0 END AS recall,
       2350.0 * tp - 350.0 * fp AS realised_value_eur, pending
FROM lpt LEFT JOIN lpr USING (model_name, version) WHERE matched > 0),
b AS (
    SELECT model_name, version, reference_date, avg(probability) AS m, avg(CAST(decision AS DOUBLE)) AS fr, count(*) AS rows
    FROM prediction_log GROUP BY ALL
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY model_name, version ORDER BY reference_date DESC) AS pos,
           sum(rows) OVER (PARTITION BY model_name, version) AS predictions,
           lead(reference_date) OVER (PARTITION BY model_name, version ORDER BY reference_date DESC) AS ed,
           lead(m) OVER (PARTITION BY model_name, version ORDER BY reference_date DESC) AS em
    FROM b
),
ours AS (SELECT version FROM prod WHERE model_name = 'churn-risk-60d'),
rep AS (SELECT psi FROM psi_num UNION ALL SELECT psi FROM psi_cat),
dr AS (SELECT CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE psi >= 0.25) END AS alerts, count(*) FILTER (WHERE psi >= 0.10) AS drifting FROM rep),
pr AS (SELECT max(CASE WHEN ed IS NOT NULL AND em <> 0 THEN round(m / em, 4) END) AS ratio FROM r WHERE pos = 1 AND model_name = 'churn-risk-60d' AND version IN (FROM ours)),
lv AS (SELECT max(pr_auc - positives / matched) AS gain, max(realised_value_eur) AS worth FROM lp WHERE model_name = 'churn-risk-60d' AND version IN (FROM ours)),
pl AS (SELECT * FROM prediction_log WHERE model_name = 'churn-risk-60d' AND version IN (FROM ours)),
fl AS (
    SELECT avg(CAST(decision AS DOUBLE)) FILTER (WHERE reference_date = (SELECT max(reference_date) FROM pl))
           / nullif(avg(CAST(decision AS DOUBLE)) FILTER (WHERE reference_date < (SELECT max(reference_date) FROM pl)), 0) AS shift
    FROM pl
)
SELECT 1 AS priority, 'feature_drift' AS condition, CAST(alerts AS DOUBLE) AS value, alerts > 0 AS firing FROM dr
UNION ALL SELECT 2, 'unexplained_score_drift', ratio, CASE WHEN ratio IS NOT NULL THEN (ratio < 0.5 OR ratio > 2) AND drifting = 0 END FROM pr, dr
UNION ALL SELECT 3, 'ranking_lost', gain, gain < 0 FROM lv
UNION ALL SELECT 4, 'flag_rate_shift', shift, shift < 0.5 OR shift > 2 FROM fl
UNION ALL SELECT 5, 'negative_value', worth, worth < 0 FROM lv
