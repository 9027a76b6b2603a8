-- An expression: the distance between rows a and b, which have lat and lon. NaN unless all four are finite.
CASE WHEN isfinite(a.lat) AND isfinite(a.lon) AND isfinite(b.lat) AND isfinite(b.lon)
     THEN 2 * 6371.0::DOUBLE * asin(sqrt(least(1, greatest(0,
              pow(sin(radians(b.lat - a.lat) / 2), 2)
              + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))))
     ELSE 'NaN'::DOUBLE END
