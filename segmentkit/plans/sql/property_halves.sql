-- Side of the median tax value and median year built for each record.
WITH m AS (SELECT quantile_cont(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END, 0.5) AS tax_median, quantile_cont(yearbuilt, 0.5) AS year_median FROM properties_2017)
SELECT id,
       CASE WHEN CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END < m.tax_median THEN 'bottom_50' ELSE 'top_50' END AS tax_half,
       CASE WHEN yearbuilt <= m.year_median THEN 'older_than_median' ELSE 'newer_than_median' END AS age_half
FROM properties_2017, m
