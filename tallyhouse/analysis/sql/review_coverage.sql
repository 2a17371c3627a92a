SELECT count(*) FILTER (is_reviewed) AS reviewed, count(*) AS delivered,
    avg(if(is_reviewed, 100, 0))::DECIMAL(27,9)::DECIMAL(18,2) AS coverage_pct
FROM deliveries
