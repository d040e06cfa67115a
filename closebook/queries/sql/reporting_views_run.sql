SELECT 'actuarial_reporting' AS view_name, (SELECT count(*) FROM actuarial_reporting) AS rows_before,
       (SELECT count(DISTINCT (line_of_business, accident_year)) FROM late_fact_refresh) AS rows_after
UNION ALL
SELECT 'risk_fraud_reporting', (SELECT count(*) FROM risk_fraud_reporting),
       (SELECT count(DISTINCT (line_of_business, region, triage_priority)) FROM late_triage_refresh)
UNION ALL
SELECT 'policy_reporting', count(*), count(*) FROM policy_reporting
UNION ALL
SELECT 'claims_reporting', (SELECT count(*) FROM claims_reporting),
       (SELECT count(DISTINCT (line_of_business, region, claim_status, severity_band)) FROM late_fact_refresh)
UNION ALL
SELECT 'finance_reporting', (SELECT count(*) FROM finance_full_run), (SELECT count(*) FROM finance_reporting)
UNION ALL
SELECT 'finance_reporting_by_origin', (SELECT count(*) FROM finance_full_run),
       (SELECT count(*) FROM finance_reporting_by_origin)
UNION ALL
SELECT 'late_arrival_summary', 0, count(*) FROM late_arrival_summary
