WITH RECURSIVE links AS MATERIALIZED (SELECT * FROM ({{location_distances}}) WHERE distance_km <= 5),
joined AS (
    SELECT location_id, location_id AS member FROM locations
    UNION
    SELECT joined.location_id, other_id FROM joined JOIN links ON links.location_id = member
)
SELECT location_id, min(member) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.location_id = joined.location_id) AS links
FROM joined
GROUP BY location_id
