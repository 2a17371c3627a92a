SELECT year_month, count(*) AS delivered, count(*) FILTER (is_reviewed) AS reviewed,
    (reviewed / delivered * 100)::DECIMAL(27,9)::DECIMAL(18,2) AS coverage_pct,
    coverage_pct < 99.33 AS below_baseline
FROM deliveries GROUP BY year_month
