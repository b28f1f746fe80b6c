-- The great-circle distance between every two placed locations.
WITH placed AS (SELECT * FROM locations WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
SELECT here.location_id, there.location_id AS other_id, {{great_circle_km}} AS distance_km
FROM placed AS here JOIN placed AS there ON here.location_id <> there.location_id
