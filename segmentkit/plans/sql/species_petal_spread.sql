-- Count, extremes and quartiles of petal length per species (NULL a group).
SELECT species, count(CASE WHEN isnan(petal_length) THEN NULL ELSE petal_length END) AS n, min(CASE WHEN isnan(petal_length) THEN NULL ELSE petal_length END) AS min, quantile_cont(CASE WHEN isnan(petal_length) THEN NULL ELSE petal_length END, 0.25) AS q25,
       quantile_cont(CASE WHEN isnan(petal_length) THEN NULL ELSE petal_length END, 0.5) AS median, quantile_cont(CASE WHEN isnan(petal_length) THEN NULL ELSE petal_length END, 0.75) AS q75, max(CASE WHEN isnan(petal_length) THEN NULL ELSE petal_length END) AS max
FROM flowers GROUP BY species
