-- Exact interpolated quartiles and median of tax value per county code (NULL a group).
SELECT fips, count(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS n,
       quantile_cont(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END, 0.5) AS median, quantile_cont(CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END, 0.75) AS q3
FROM properties_2017 GROUP BY fips
