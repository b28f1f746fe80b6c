-- The distance between the coordinates of relations named here and there.
2 * 6371 * asin(sqrt(least(1,
    pow(sin(radians(there.latitude - here.latitude) / 2), 2)
    + cos(radians(here.latitude)) * cos(radians(there.latitude))
    * pow(sin(radians(there.longitude - here.longitude) / 2), 2))))
