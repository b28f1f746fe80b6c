WITH RECURSIVE wet AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY date, location_id) AS id, location_id, date, total_rain_24h AS rain
    FROM ({{clean_stored}}) WHERE total_rain_24h >= 1
), touches AS MATERIALIZED (
    SELECT one.id, other.id AS next_id
    FROM wet AS one JOIN wet AS other ON one.location_id = other.location_id AND abs(one.date - other.date) = 1
    UNION ALL
    SELECT one.id, other.id
    FROM wet AS one
    JOIN ({{location_distances}}) AS pair ON pair.location_id = one.location_id AND distance_km <= 30
    JOIN wet AS other ON other.location_id = other_id AND other.date = one.date
), spread AS (
    SELECT id, id AS origin FROM wet WHERE id NOT IN (SELECT id FROM touches WHERE next_id < id)
    UNION
    SELECT next_id, origin FROM spread JOIN touches USING (id) WHERE origin < next_id
)
SELECT min(date) AS start_date, arg_min(location_id, id) AS first_location_id, max(date) AS end_date,
       count(*) AS wet_days, count(DISTINCT location_id) AS locations, sum(rain) AS total_mm, max(rain) AS peak_mm
FROM wet JOIN (SELECT id, min(origin) AS origin FROM spread GROUP BY id) USING (id)
GROUP BY origin
