-- Last valid edit per exact name decides; deletes remove, upserts insert or replace.
WITH valid AS (
    SELECT * FROM cost_edits
    WHERE (action = 'upsert' AND product_name IS NOT NULL AND product_name <> ''
           AND unit_cost IS NOT NULL AND unit_cost >= 0)
       OR (action = 'delete' AND product_name IS NOT NULL)
), last AS (
    SELECT product_name, arg_max(action, edit_seq) AS action, arg_max(unit_cost, edit_seq) AS unit_cost
    FROM valid GROUP BY product_name
)
SELECT product_name, CAST(unit_cost AS DECIMAL(18,2)) AS unit_cost FROM cost_catalog
WHERE product_name NOT IN (SELECT product_name FROM last)
UNION ALL
SELECT product_name, CAST(unit_cost AS DECIMAL(18,2)) FROM last WHERE action = 'upsert'
