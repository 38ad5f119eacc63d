WITH tx AS (SELECT DISTINCT id, parcelid, transactiondate FROM predictions_2017),
latest AS (SELECT parcelid, max(transactiondate) AS latest FROM tx GROUP BY parcelid),
records AS (
  SELECT p.parcelid, count(*) FILTER (l.propertylandusedesc = 'Single Family Residential') AS homes,
         count(*) FILTER (l.propertylandusedesc = 'Single Family Residential' AND NOT isnan(p.latitude) AND NOT isnan(p.longitude)) AS kept_rows
  FROM properties_2017 p LEFT JOIN propertylandusetype l USING (propertylandusetypeid) GROUP BY p.parcelid
),
judged AS (
  SELECT tx.id, coalesce(kept_rows, 0) AS kept_rows,
         CASE WHEN tx.parcelid IS NULL THEN 'no_parcel' WHEN transactiondate IS NULL THEN 'no_date' WHEN transactiondate < latest THEN 'older_sale'
              WHEN transactiondate > DATE '2017-12-31' THEN 'after_cutoff' WHEN records.parcelid IS NULL THEN 'no_property'
              WHEN homes = 0 THEN 'not_single_family' WHEN kept_rows = 0 THEN 'no_location' ELSE 'kept' END AS outcome
  FROM tx LEFT JOIN latest USING (parcelid) LEFT JOIN records USING (parcelid)
)
SELECT id AS transaction_id, outcome, CASE WHEN outcome = 'kept' THEN kept_rows ELSE 0 END AS snapshot_rows FROM judged
