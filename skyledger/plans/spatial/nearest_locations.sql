SELECT pair.location_id,
       (row_number() OVER (PARTITION BY pair.location_id ORDER BY round(distance_km * 1000), other_id))::INT
           AS neighbour_rank,
       other_id AS neighbour_id, distance_km,
       CASE WHEN (there.elevation - here.elevation) {{is_a_number}} THEN there.elevation - here.elevation END
           AS elevation_difference
FROM ({{location_distances}}) AS pair
JOIN locations AS here ON here.location_id = pair.location_id
JOIN locations AS there ON there.location_id = other_id
WHERE distance_km <= 50
QUALIFY neighbour_rank <= 3
