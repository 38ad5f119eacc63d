-- The ten customers with the smallest ids.
SELECT customer_id, gender, age, annual_income, spending_score,
       CAST(row_number() OVER (ORDER BY customer_id) AS INTEGER) AS position
FROM mall_customers ORDER BY customer_id LIMIT 10
