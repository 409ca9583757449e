-- Export then load is the identity on the catalog.
SELECT product_name, CAST(unit_cost AS DECIMAL(18,2)) AS unit_cost FROM cost_catalog
