"""Reference SQL (DuckDB dialect) stating what the named queries return.

Each constant is a standalone query over the stored tables registered as
views under their own names.  They are written independently of the Spark
code, from the definitions of the results, and the tests compare the two.
"""

def ratio_sql(num: str, den: str, scale: int, width: int = 18) -> str:
    """SQL for num / den rounded half-up to ``scale`` places with exact integer arithmetic.

    ``num`` may be a decimal with up to 10 places; the result is null when den is 0 or null.
    """
    n = f"CAST(round(abs({num}) * 10000000000) AS HUGEINT)"
    d = f"CAST(round(abs({den}) * 10000000000) AS HUGEINT)"
    units = f"(sign({num}) * sign({den}) * ((2 * {n} * {10 ** scale} + {d}) // (2 * {d})))"
    return (f"CASE WHEN coalesce({den}, 0) = 0 THEN NULL ELSE "
            f"CAST(CAST({units} AS DECIMAL(38,0)) * CAST('1e-{scale}' AS DECIMAL(38,{scale})) AS DECIMAL({width},{scale})) END")


def half_up_sql(expr: str, scale: int, width: int = 18) -> str:
    """SQL rounding a decimal or exact value half-up, typed decimal(width, scale)."""
    return f"CAST(round(CAST({expr} AS DECIMAL(38,10)), {scale}) AS DECIMAL({width},{scale}))"


# Raw feed lines with trimmed text fields and parsed values.
_FEED_PARSED = r"""
feed_t AS (
  SELECT f.*,
    trim(coalesce(encounter_id, ''), ' ' || chr(9) || chr(13) || chr(10)) AS t_eid,
    trim(coalesce(patient_id, ''), ' ' || chr(9) || chr(13) || chr(10)) AS t_pid,
    trim(coalesce(practice_id, ''), ' ' || chr(9) || chr(13) || chr(10)) AS t_prac,
    trim(coalesce(encounter_date, ''), ' ' || chr(9) || chr(13) || chr(10)) AS t_edate,
    upper(trim(coalesce(encounter_type_code, ''), ' ' || chr(9) || chr(13) || chr(10))) AS t_code,
    trim(coalesce(clinician_id, ''), ' ' || chr(9) || chr(13) || chr(10)) AS t_clin,
    trim(coalesce(diagnosis_code, ''), ' ' || chr(9) || chr(13) || chr(10)) AS t_dx,
    trim(coalesce(cost, ''), ' ' || chr(9) || chr(13) || chr(10)) AS t_cost,
    trim(coalesce(source_file_date, ''), ' ' || chr(9) || chr(13) || chr(10)) AS t_fdate
  FROM encounter_feed f
),
feed_p AS (
  SELECT *,
    CASE WHEN regexp_full_match(t_eid, '[+-]?[0-9]+') THEN try_cast(t_eid AS BIGINT) END AS p_eid,
    CASE WHEN regexp_full_match(t_pid, '[+-]?[0-9]+') THEN try_cast(t_pid AS BIGINT) END AS p_pid,
    CASE WHEN regexp_full_match(t_prac, '[+-]?[0-9]+') THEN try_cast(t_prac AS INTEGER) END AS p_prac,
    CASE WHEN regexp_full_match(t_edate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(t_edate, '%Y-%m-%d') AS DATE) END AS p_edate,
    CASE WHEN regexp_full_match(t_clin, '[+-]?[0-9]+') THEN try_cast(t_clin AS INTEGER) END AS p_clin,
    CASE WHEN regexp_full_match(t_cost, '[+-]?[0-9]+(\.[0-9]+)?')
         THEN round(CAST(t_cost AS DECIMAL(38,10)), 2) END AS p_cost,
    CASE WHEN regexp_full_match(t_fdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(t_fdate, '%Y-%m-%d') AS DATE) END AS p_fdate
  FROM feed_t
),
feed_v AS (
  SELECT p.*, et.encounter_type_name AS type_name,
    CASE
      WHEN p_eid IS NULL THEN 'Invalid encounter_id'
      WHEN p_pid IS NULL THEN 'Invalid patient_id'
      WHEN p_prac IS NULL THEN 'Invalid practice_id'
      WHEN p_edate IS NULL THEN 'Invalid encounter_date'
      WHEN t_code = '' THEN 'Missing encounter_type_code'
      WHEN et.encounter_type_code IS NULL THEN 'Unknown encounter_type_code'
      WHEN p_clin IS NULL THEN 'Invalid clinician_id'
      WHEN p_cost IS NULL THEN 'Invalid cost'
      WHEN p_cost < 0 THEN 'Negative cost not allowed'
      WHEN p_fdate IS NULL THEN 'Invalid source_file_date'
      WHEN p_edate > p_fdate THEN 'Encounter date after source file date'
    END AS error_reason
  FROM feed_p p LEFT JOIN encounter_types et ON et.encounter_type_code = p.t_code
)"""

_VALID = r"""
valid AS (
  SELECT p_eid AS encounter_id, p_pid AS patient_id, p_prac AS practice_id, p_edate AS encounter_date,
         t_code AS encounter_type_code, type_name AS encounter_type_name, p_clin AS clinician_id,
         CASE WHEN t_dx = '' THEN NULL ELSE t_dx END AS diagnosis_code,
         CAST(p_cost AS DECIMAL(12,2)) AS cost, p_fdate AS source_file_date, source_file_name, line_number,
         CAST(strptime(regexp_extract(source_file_name, '_([0-9]{8})\.[A-Za-z]+$', 1), '%Y%m%d') AS DATE) AS fdate
  FROM feed_v WHERE error_reason IS NULL
)"""

_CURATED = r"""
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY encounter_id, patient_id, practice_id, encounter_date, encounter_type_code, clinician_id
      ORDER BY fdate DESC, source_file_name DESC, line_number ASC) AS rn,
    min(fdate) OVER (PARTITION BY encounter_id, patient_id, practice_id, encounter_date, encounter_type_code,
                     clinician_id) AS first_fdate
  FROM valid
),
enc AS (
  SELECT encounter_id, patient_id, practice_id, encounter_date, encounter_type_code, encounter_type_name,
         clinician_id, diagnosis_code, cost, source_file_date, source_file_name,
         CAST(first_fdate + INTERVAL 1 DAY + INTERVAL 1 HOUR AS TIMESTAMP) AS created_datetime,
         CAST(fdate + INTERVAL 1 DAY + INTERVAL 1 HOUR AS TIMESTAMP) AS updated_datetime
  FROM ranked WHERE rn = 1
)"""

CURATED_CTES = "WITH" + _FEED_PARSED + "," + _VALID + "," + _CURATED

ENCOUNTER_QUARANTINE = "WITH" + _FEED_PARSED + r"""
SELECT source_file_name, line_number, encounter_id, patient_id, practice_id, encounter_date, encounter_type_code,
       clinician_id, diagnosis_code, cost, source_file_date, error_reason
FROM feed_v WHERE error_reason IS NOT NULL
"""

ENCOUNTER_CURATED = CURATED_CTES + """
SELECT * FROM enc
"""

DAILY_KPIS = CURATED_CTES + f""",
d AS (
  SELECT encounter_date AS activity_date, count(*) AS encounters, count(DISTINCT patient_id) AS patients,
         count(DISTINCT practice_id) AS practices, count(DISTINCT clinician_id) AS clinicians,
         sum(cost) AS total, min(cost) AS mn, max(cost) AS mx,
         count(*) FILTER (WHERE diagnosis_code IS NULL) AS null_diagnosis_count
  FROM enc GROUP BY encounter_date
),
w AS (
  SELECT *,
    sum(encounters) OVER (ORDER BY activity_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS s7,
    count(*) OVER (ORDER BY activity_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS n7,
    sum(encounters) OVER (ORDER BY activity_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS s30,
    count(*) OVER (ORDER BY activity_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS n30
  FROM d
)
SELECT activity_date, encounters, patients, practices, clinicians,
  CAST(total AS DECIMAL(18,2)) AS total_cost,
  {ratio_sql("total", "encounters", 2)} AS avg_cost,
  CAST(mn AS DECIMAL(18,2)) AS min_cost, CAST(mx AS DECIMAL(18,2)) AS max_cost,
  {ratio_sql("total", "patients", 2)} AS cost_per_patient,
  {ratio_sql("total", "practices", 2)} AS cost_per_practice,
  null_diagnosis_count,
  {ratio_sql("null_diagnosis_count", "encounters", 4)} AS null_diagnosis_rate,
  {ratio_sql("s7", "n7", 2)} AS avg_7_rows,
  {ratio_sql("s30", "n30", 2)} AS avg_30_rows
FROM w
"""

DAILY_DEMAND = CURATED_CTES + f""",
d AS (
  SELECT encounter_date, count(*) AS encounters, count(DISTINCT patient_id) AS patients,
         count(DISTINCT practice_id) AS practices, count(DISTINCT clinician_id) AS clinicians, sum(cost) AS total
  FROM enc GROUP BY encounter_date
),
w AS (
  SELECT *,
    sum(encounters) OVER (ORDER BY encounter_date ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS s6,
    count(*) OVER (ORDER BY encounter_date ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS n6,
    stddev_samp(encounters) OVER (ORDER BY encounter_date ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS sd6,
    sum(encounters) OVER (ORDER BY encounter_date ROWS BETWEEN 29 PRECEDING AND 1 PRECEDING) AS s29,
    count(*) OVER (ORDER BY encounter_date ROWS BETWEEN 29 PRECEDING AND 1 PRECEDING) AS n29,
    lag(encounters) OVER (ORDER BY encounter_date) AS prev
  FROM d
),
x AS (
  SELECT *, {ratio_sql("s6", "n6", 2)} AS m, {half_up_sql("sd6", 2)} AS s, {ratio_sql("s29", "n29", 2)} AS a29 FROM w
)
SELECT encounter_date, encounters, patients, practices, clinicians, CAST(total AS DECIMAL(18,2)) AS total_cost,
  {ratio_sql("total", "encounters", 2)} AS avg_cost,
  {ratio_sql("total", "patients", 2)} AS cost_per_patient,
  m AS avg_6_prior, s AS sd_6_prior, a29 AS avg_29_prior, prev AS prev_encounters, encounters - prev AS delta,
  {ratio_sql("encounters - prev", "prev", 4)} AS change_rate,
  CASE WHEN m IS NULL THEN 'INSUFFICIENT_HISTORY'
       WHEN encounters > m + 2 * coalesce(s, 0) THEN 'OVERLOAD'
       WHEN encounters > m + coalesce(s, 0) THEN 'HIGH_PRESSURE'
       WHEN encounters < m - 2 * coalesce(s, 0) THEN 'UNDERUTILISED'
       ELSE 'NORMAL' END AS demand_status,
  coalesce({ratio_sql("encounters - m", "m", 4)}, CAST(0 AS DECIMAL(18,4))) AS strain_score
FROM x
"""

VOLUME_ANOMALY_CHECK = CURATED_CTES + f""",
m AS (SELECT encounter_date AS metric_date, count(*) AS n FROM enc GROUP BY 1),
h AS (
  SELECT a.metric_date, a.n, count(b.n) AS k, sum(b.n) AS s, stddev_samp(b.n) AS sd
  FROM m a LEFT JOIN m b ON b.metric_date BETWEEN a.metric_date - 14 AND a.metric_date - 1
  GROUP BY a.metric_date, a.n
),
x AS (SELECT *, {ratio_sql("s", "k", 4)} AS base, coalesce({half_up_sql("sd", 4)}, CAST(0 AS DECIMAL(18,4))) AS sd4 FROM h)
SELECT 'VOL_DAILY_TOTAL' AS rule_code, metric_date, CAST(NULL AS VARCHAR) AS dimension_1,
  CAST(n AS DECIMAL(18,4)) AS metric_value, base AS baseline_value,
  CASE WHEN k >= 7 THEN CAST(base - 2 * sd4 AS DECIMAL(18,4)) END AS threshold_min,
  CASE WHEN k >= 7 THEN CAST(base + 2 * sd4 AS DECIMAL(18,4)) END AS threshold_max,
  CASE WHEN k < 7 THEN 'INFO' WHEN n BETWEEN base - 2 * sd4 AND base + 2 * sd4 THEN 'PASS' ELSE 'FAIL' END AS status,
  CASE WHEN k >= 7 AND NOT (n BETWEEN base - 2 * sd4 AND base + 2 * sd4) THEN n ELSE 0 END AS rows_affected
FROM x
"""

DUPLICATE_KEY_CHECK = "WITH" + _FEED_PARSED + "," + _VALID + r""",
g AS (
  SELECT encounter_date, count(*) AS c FROM valid
  GROUP BY encounter_id, patient_id, practice_id, encounter_date, encounter_type_code, clinician_id
),
d AS (SELECT encounter_date, count(*) FILTER (WHERE c > 1) AS k FROM g GROUP BY encounter_date)
SELECT 'DUP_BUSINESS_KEY' AS rule_code, encounter_date AS metric_date, CAST(k AS DECIMAL(18,4)) AS metric_value,
  CASE WHEN k > 0 THEN 'FAIL' ELSE 'PASS' END AS status, k AS rows_affected
FROM d
"""

TYPE_DISTRIBUTION_DRIFT = CURATED_CTES + f""",
t AS (SELECT encounter_date, encounter_type_code, count(*) AS n FROM enc GROUP BY 1, 2),
s AS (SELECT *, {ratio_sql("n", "sum(n) OVER (PARTITION BY encounter_date)", 4)} AS share FROM t),
h AS (
  SELECT a.encounter_date, a.encounter_type_code, a.n, a.share, count(b.share) AS k, sum(b.share) AS ss
  FROM s a LEFT JOIN s b ON b.encounter_type_code = a.encounter_type_code
    AND b.encounter_date BETWEEN a.encounter_date - 14 AND a.encounter_date - 1
  GROUP BY 1, 2, 3, 4
),
x AS (SELECT *, {ratio_sql("ss", "k", 4)} AS base FROM h)
SELECT 'DIST_ENCOUNTER_TYPE' AS rule_code, encounter_date AS metric_date, encounter_type_code AS dimension_1,
  share AS metric_value, CASE WHEN k >= 7 THEN base END AS baseline_value,
  CASE WHEN k < 7 THEN 'INFO' WHEN abs(share - base) <= 0.15 THEN 'PASS' ELSE 'WARN' END AS status,
  CASE WHEN k >= 7 AND abs(share - base) > 0.15 THEN n ELSE 0 END AS rows_affected
FROM x
"""

COST_OUTLIER_CHECK = CURATED_CTES + r""",
d AS (SELECT DISTINCT encounter_date FROM enc),
h AS (
  SELECT d.encounter_date, count(e.cost) AS k, sum(e.cost) AS s, sum(e.cost * e.cost) AS ss
  FROM d LEFT JOIN enc e ON e.encounter_date BETWEEN d.encounter_date - 30 AND d.encounter_date - 1
  GROUP BY 1
),
t AS (
  SELECT encounter_date, k, round(CAST(s AS DECIMAL(38,10)) / k, 4) AS mean,
    CASE WHEN k >= 10 THEN round(CAST(s AS DOUBLE) / k + 3 * sqrt(CAST((k * ss - s * s) AS DOUBLE) / (k * (k - 1))), 4) END AS thr
  FROM h
),
f AS (
  SELECT t.encounter_date, count(e.cost) AS flagged, max(e.cost) AS mx
  FROM t LEFT JOIN enc e ON e.encounter_date = t.encounter_date AND t.thr IS NOT NULL AND e.cost > t.thr
  GROUP BY 1
)
SELECT 'OUTLIER_COST' AS rule_code, f.encounter_date AS metric_date, CAST(mx AS DECIMAL(18,4)) AS metric_value,
  CASE WHEN flagged > 0 THEN CAST(mean AS DECIMAL(18,4)) END AS baseline_value,
  CASE WHEN flagged > 0 THEN CAST(thr AS DECIMAL(18,4)) END AS threshold_max,
  CASE WHEN flagged > 0 THEN 'WARN' ELSE 'PASS' END AS status, flagged AS rows_affected
FROM f JOIN t USING (encounter_date)
"""

_SEGMENT_PROFILE = f""",
p AS (
  SELECT patient_id, min(encounter_date) AS first_date, max(encounter_date) AS last_date,
    count(DISTINCT encounter_date) AS active_days, count(*) AS n, sum(cost) AS c,
    count(DISTINCT practice_id) AS pr, count(DISTINCT clinician_id) AS cl, count(DISTINCT diagnosis_code) AS x,
    count(DISTINCT encounter_type_code) AS t,
    (SELECT max(encounter_date) FROM enc) - max(encounter_date) AS recency
  FROM enc GROUP BY patient_id
),
seg AS (
SELECT patient_id, first_date, last_date, active_days, n AS encounters, CAST(c AS DECIMAL(18,2)) AS total_cost,
  {ratio_sql("c", "n", 2)} AS avg_cost, pr AS practices, cl AS clinicians, x AS diagnoses, t AS types,
  CAST(recency AS INTEGER) AS recency_days,
  CASE WHEN n >= 12 THEN 'HIGH_UTILISATION' WHEN n >= 5 THEN 'MEDIUM_UTILISATION' ELSE 'LOW_UTILISATION' END
    AS utilisation_band,
  CASE WHEN c >= 700 THEN 'HIGH_COST' WHEN c >= 250 THEN 'MEDIUM_COST' ELSE 'LOW_COST' END AS cost_band,
  CASE WHEN x >= 4 OR t >= 3 OR pr >= 2 THEN 'HIGH_COMPLEXITY' WHEN x >= 2 OR t >= 2 THEN 'MEDIUM_COMPLEXITY'
       ELSE 'LOW_COMPLEXITY' END AS complexity_band,
  CASE WHEN n >= 12 AND c >= 700 THEN 'HIGH_NEEDS_HIGH_COST' WHEN n >= 12 THEN 'FREQUENT_ATTENDER'
       WHEN c >= 700 THEN 'HIGH_COST_CASE' WHEN x >= 4 OR pr >= 2 THEN 'COMPLEX_MULTI_TOUCH'
       WHEN recency <= 30 AND n <= 3 THEN 'RECENT_LOW_TOUCH' ELSE 'STABLE_STANDARD' END AS segment
FROM p
)"""

PATIENT_SEGMENTS = CURATED_CTES + _SEGMENT_PROFILE + """
SELECT * FROM seg
"""

HIGH_VALUE_PATIENTS = CURATED_CTES + _SEGMENT_PROFILE + """
SELECT patient_id, segment, encounters, total_cost, practices, diagnoses,
  CAST(dense_rank() OVER (ORDER BY total_cost DESC) AS INTEGER) AS cost_rank
FROM seg WHERE segment IN ('HIGH_NEEDS_HIGH_COST', 'HIGH_COST_CASE', 'COMPLEX_MULTI_TOUCH')
"""

PRACTICE_CAPACITY = CURATED_CTES + f""",
dl AS (SELECT practice_id, encounter_date, count(*) AS l FROM enc GROUP BY 1, 2),
prof AS (SELECT practice_id, count(*) AS days, max(l) AS pk, min(l) AS lo, stddev_samp(l) AS sd FROM dl GROUP BY 1),
f AS (SELECT practice_id, count(*) AS n, sum(cost) AS c, count(DISTINCT patient_id) AS pa,
        count(DISTINCT clinician_id) AS cl FROM enc GROUP BY 1),
x AS (
  SELECT f.*, prof.days, prof.pk, prof.lo, prof.sd, {ratio_sql("n", "days", 2)} AS avg_load
  FROM f JOIN prof USING (practice_id)
)
SELECT practice_id, n AS encounters, pa AS patients, cl AS clinicians, days AS active_days, avg_load AS avg_daily_load,
  {ratio_sql("c", "days", 2)} AS cost_per_active_day, {ratio_sql("c", "n", 2)} AS cost_per_encounter,
  {ratio_sql("c", "pa", 2)} AS cost_per_patient, pk AS peak_daily_load, lo AS min_daily_load,
  {half_up_sql("sd", 2)} AS sd_daily_load,
  CASE WHEN avg_load >= 25 THEN 'VERY_HIGH_CAPACITY' WHEN avg_load >= 15 THEN 'HIGH_CAPACITY'
       WHEN avg_load >= 8 THEN 'MEDIUM_CAPACITY' ELSE 'LOW_CAPACITY' END AS capacity_band,
  CASE WHEN pk >= 1.8 * avg_load THEN 'HIGH_STRAIN_RISK' WHEN pk >= 1.4 * avg_load THEN 'MODERATE_STRAIN_RISK'
       ELSE 'LOW_STRAIN_RISK' END AS strain_risk,
  CAST(dense_rank() OVER (ORDER BY avg_load DESC) AS INTEGER) AS load_rank,
  CAST(dense_rank() OVER (ORDER BY pk DESC) AS INTEGER) AS peak_rank
FROM x
"""

_MEASUREMENTS = r"""
WITH meas AS (
  SELECT DISTINCT ON (outcome_id) * FROM trial_outcomes WHERE is_primary AND outcome_score IS NOT NULL
),
enr AS (SELECT patient_id, trim(trial_group) AS arm, withdrawn, sex, age, disease_subtype FROM trial_enrollment),
base AS (
  SELECT patient_id, arg_min(outcome_score, (outcome_date, outcome_id)) AS b,
         min(outcome_date) AS bd FROM meas GROUP BY patient_id
),
fu AS (
  SELECT m.patient_id, count(*) AS k, arg_max(m.outcome_score, (m.outcome_date, m.outcome_id)) AS latest,
         max(m.outcome_score) AS hi
  FROM meas m JOIN base USING (patient_id) WHERE m.outcome_date > base.bd GROUP BY m.patient_id
),
chg AS (
  SELECT base.patient_id, b, latest, hi, latest - b AS lc, hi - b AS bc, coalesce(k, 0) AS follow_ups
  FROM base LEFT JOIN fu USING (patient_id)
),
cat AS (
  SELECT enr.*, chg.lc, chg.bc, chg.follow_ups,
    CASE WHEN coalesce(chg.follow_ups, 0) = 0 THEN 'No Follow-up' WHEN lc >= 3 THEN 'Strong Responder'
         WHEN lc >= 1 THEN 'Responder' ELSE 'Non-Responder' END AS category
  FROM enr LEFT JOIN chg USING (patient_id)
)"""

TRIAL_CHANGE_FROM_BASELINE = _MEASUREMENTS + f"""
SELECT patient_id, CAST(b AS INTEGER) AS baseline_score, CAST(latest AS INTEGER) AS latest_score,
  CAST(hi AS INTEGER) AS highest_score, CAST(lc AS INTEGER) AS latest_change, CAST(bc AS INTEGER) AS best_change,
  {ratio_sql("lc * 100", "b", 2)} AS pct_change, follow_ups
FROM chg
"""

TRIAL_RESPONDERS = _MEASUREMENTS + f"""
SELECT arm, count(*) AS enrolled, count(*) FILTER (WHERE category = 'Strong Responder') AS strong_responders,
  count(*) FILTER (WHERE category = 'Responder') AS responders,
  count(*) FILTER (WHERE category = 'Non-Responder') AS non_responders,
  count(*) FILTER (WHERE category = 'No Follow-up') AS no_follow_up,
  {ratio_sql("100 * count(*) FILTER (WHERE category IN ('Strong Responder', 'Responder'))", "count(*)", 2)}
    AS responder_rate
FROM cat GROUP BY arm
"""

TRIAL_OUTCOME_TREND = _MEASUREMENTS + """
SELECT arm, outcome_date, CAST(trunc(sum(outcome_score) / count(*)) AS INTEGER) AS avg_score, count(*) AS observations
FROM meas JOIN enr USING (patient_id) GROUP BY arm, outcome_date
"""

_EVENTS = r"""
WITH ev AS (SELECT DISTINCT ON (visit_id, sequence_number) * FROM page_events),
prod AS (SELECT page_id, product_id FROM site_pages WHERE product_id IS NOT NULL),
names AS (SELECT product_id, min(page_name) AS page_name, min(product_category) AS product_category
          FROM site_pages WHERE product_id IS NOT NULL GROUP BY product_id),
bought AS (SELECT visit_id, bool_or(event_type = 3) AS purchased FROM ev GROUP BY visit_id),
pairs AS (
  SELECT visit_id, product_id, count(*) FILTER (WHERE event_type = 1) AS v, count(*) FILTER (WHERE event_type = 2) AS a
  FROM ev JOIN prod USING (page_id) GROUP BY 1, 2
)"""

PRODUCT_FUNNEL = _EVENTS + """
SELECT product_id, page_name, product_category, sum(v) AS views, sum(a) AS cart_adds,
  count(*) FILTER (WHERE a = 1 AND NOT purchased) AS abandoned, count(*) FILTER (WHERE a = 1 AND purchased) AS purchased
FROM pairs JOIN bought USING (visit_id) JOIN names USING (product_id)
GROUP BY product_id, page_name, product_category
"""

CHECKOUT_ABANDONMENT = _EVENTS + f""",
v AS (
  SELECT visit_id,
    bool_or(page_id IN (SELECT page_id FROM site_pages WHERE page_name = 'Checkout') AND event_type <> 3) AS co,
    bool_or(event_type = 3) AS pu
  FROM ev GROUP BY visit_id
),
g AS (SELECT count(*) FILTER (WHERE co) AS checkout_visits, count(*) FILTER (WHERE pu) AS purchase_visits FROM v)
SELECT checkout_visits, purchase_visits,
  CAST(1 - {ratio_sql("purchase_visits", "checkout_visits", 4, 10)} AS DECIMAL(10,4)) AS abandonment
FROM g
"""

VISIT_SUMMARY = _EVENTS + r""",
camp(campaign_name, s, e) AS (VALUES
  ('Spring Garden Week', TIMESTAMP '2025-03-10 00:00:00', TIMESTAMP '2025-03-24 00:00:00'),
  ('Summer Outdoor Sale', TIMESTAMP '2025-06-16 00:00:00', TIMESTAMP '2025-07-14 00:00:00'),
  ('Winter Gift Drive', TIMESTAMP '2025-11-24 00:00:00', TIMESTAMP '2025-12-24 00:00:00')),
v AS (
  SELECT visit_id, max(cookie_id) AS cookie, min(event_time) AS visit_start,
    count(*) FILTER (WHERE event_type = 1) AS page_views, count(*) FILTER (WHERE event_type = 2) AS cart_adds,
    count(*) FILTER (WHERE event_type = 3) AS purchases, count(*) FILTER (WHERE event_type = 4) AS impressions,
    count(*) FILTER (WHERE event_type = 5) AS ad_clicks,
    string_agg(p.page_name, ', ' ORDER BY sequence_number) FILTER (WHERE event_type = 2) AS cart_products
  FROM ev LEFT JOIN site_pages p USING (page_id) GROUP BY visit_id
)
SELECT visit_id, u.user_id, visit_start, page_views, cart_adds, purchases, impressions, ad_clicks,
  (SELECT campaign_name FROM camp WHERE visit_start > s AND visit_start < e ORDER BY s LIMIT 1) AS campaign_name,
  cart_products
FROM v LEFT JOIN web_users u ON u.cookie_id = v.cookie
"""
