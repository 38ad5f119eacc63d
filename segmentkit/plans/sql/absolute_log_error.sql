-- Log error and its magnitude per distinct transaction.
SELECT DISTINCT id AS transaction_id,
       CASE WHEN isnan(logerror) THEN NULL ELSE logerror END AS logerror,
       abs(CASE WHEN isnan(logerror) THEN NULL ELSE logerror END) AS absolute_error
FROM predictions_2017
