SELECT entity,
       (SELECT count(*) FROM every_raw_row r WHERE r.entity = e.entity) AS raw_rows,
       (SELECT count(*) FROM every_raw_row r WHERE r.entity = e.entity)
           - (SELECT count(*) FROM every_verdict v WHERE v.entity = e.entity) AS superseded_rows,
       (SELECT count(*) FROM every_verdict v WHERE v.entity = e.entity AND NOT sound) AS quarantined_rows,
       (SELECT count(*) FROM every_verdict v WHERE v.entity = e.entity AND sound) AS clean_rows,
       (SELECT count(*) FROM every_verdict v WHERE v.entity = e.entity AND sound AND failed_rules <> '') AS warned_rows,
       failing_rules
FROM (SELECT entity, count(*) FILTER (NOT passed) AS failing_rules FROM quality_rule_results GROUP BY entity) e
