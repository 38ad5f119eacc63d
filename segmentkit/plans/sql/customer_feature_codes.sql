-- Recoded gender and right-closed age and income bins.
SELECT customer_id,
       CASE gender WHEN 'Female' THEN 1 WHEN 'Male' THEN 0 END AS gender_code,
       CASE WHEN age > 0 AND age <= 40 THEN 1 WHEN age > 40 AND age <= 80 THEN 0 END AS under_40,
       CASE WHEN annual_income > 0 AND annual_income <= 20 THEN 1
            WHEN annual_income > 20 AND annual_income <= 40 THEN 2
            WHEN annual_income > 40 AND annual_income <= 137 THEN 3 END AS income_bin
FROM mall_customers
