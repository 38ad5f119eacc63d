-- Records with both coordinates present.
SELECT id, latitude, longitude
FROM properties_2017
WHERE latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)
