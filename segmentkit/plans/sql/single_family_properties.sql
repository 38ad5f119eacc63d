-- Records whose land-use code is described exactly as a single-family residence.
SELECT p.id, p.parcelid, p.propertylandusetypeid
FROM properties_2017 p
JOIN propertylandusetype l ON p.propertylandusetypeid = l.propertylandusetypeid
WHERE l.propertylandusedesc = 'Single Family Residential'
