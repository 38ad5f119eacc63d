-- Records that are not duplexes, triplexes or quadruplexes; missing unit counts stay.
SELECT id, unitcnt FROM properties_2017 WHERE unitcnt IS NULL OR unitcnt NOT IN (2, 3, 4)
