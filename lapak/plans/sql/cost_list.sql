SELECT row_number() OVER (ORDER BY product_name) AS position, product_name,
       CAST(unit_cost AS DECIMAL(18,2)) AS unit_cost
FROM cost_catalog
