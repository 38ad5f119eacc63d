-- Nearest of five fixed centroids on (income, score); lower number on ties.
WITH centroids(cluster, cx, cy) AS (VALUES (0, 25.0, 20.0), (1, 25.0, 80.0), (2, 55.0, 50.0), (3, 88.0, 17.0), (4, 88.0, 82.0)),
dist AS (
    SELECT m.customer_id, c.cluster,
           (m.annual_income - c.cx) * (m.annual_income - c.cx) + (m.spending_score - c.cy) * (m.spending_score - c.cy) AS d
    FROM mall_customers m, centroids c
    WHERE m.annual_income IS NOT NULL AND m.spending_score IS NOT NULL
),
nearest AS (
    SELECT customer_id, cluster, d, row_number() OVER (PARTITION BY customer_id ORDER BY d, cluster) AS r FROM dist
)
SELECT m.customer_id, CAST(n.cluster AS INTEGER) AS cluster, CAST(n.d AS DOUBLE) AS sq_distance
FROM mall_customers m LEFT JOIN nearest n ON m.customer_id = n.customer_id AND n.r = 1
