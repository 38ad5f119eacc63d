-- Latest sale date and number of distinct sales per parcel.
SELECT parcelid, max(transactiondate) AS last_sale_date, count(DISTINCT id) AS sales
FROM predictions_2017
WHERE parcelid IS NOT NULL
GROUP BY parcelid
