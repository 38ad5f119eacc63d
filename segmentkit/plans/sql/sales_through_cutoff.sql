-- Distinct transactions dated on or before 2017-12-31.
SELECT DISTINCT id AS transaction_id, parcelid, transactiondate,
       CASE WHEN isnan(logerror) THEN NULL ELSE logerror END AS logerror
FROM predictions_2017
WHERE transactiondate <= DATE '2017-12-31'
