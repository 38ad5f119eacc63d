-- Rows as delivered and distinct transactions per (parcel, sale day); NULL is a value.
SELECT parcelid, transactiondate, count(*) AS rows, count(DISTINCT id) AS transactions
FROM predictions_2017
GROUP BY parcelid, transactiondate
