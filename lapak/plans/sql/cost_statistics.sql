SELECT CAST(count(*) AS BIGINT) AS entry_count, avg(CAST(unit_cost AS DOUBLE)) AS mean_cost,
       CAST(min(unit_cost) AS DECIMAL(18,2)) AS min_cost, CAST(max(unit_cost) AS DECIMAL(18,2)) AS max_cost
FROM cost_catalog
