-- The landed catalog against the one with all edits applied.
WITH valid AS (
    SELECT * FROM cost_edits
    WHERE product_name IS NOT NULL
      AND (action = 'delete' OR (action = 'upsert' AND product_name <> '' AND unit_cost >= 0))
), last AS (
    SELECT product_name, arg_max(struct_pack(a := action, cost := unit_cost), edit_seq) AS edit FROM valid GROUP BY 1
), after AS (
    SELECT product_name, unit_cost FROM cost_catalog WHERE product_name NOT IN (SELECT product_name FROM last)
    UNION ALL
    SELECT product_name, edit.cost FROM last WHERE edit.a = 'upsert'
)
SELECT coalesce(b.product_name, a.product_name) AS product_name,
       CASE WHEN b.product_name IS NULL THEN 'added' WHEN a.product_name IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.unit_cost AS old_cost, a.unit_cost AS new_cost
FROM cost_catalog b FULL JOIN after a ON a.product_name = b.product_name
WHERE b.unit_cost IS DISTINCT FROM a.unit_cost
