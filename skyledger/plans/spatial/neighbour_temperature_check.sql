WITH days AS (
    SELECT location_id, date, avg_temperature_2m_24h AS degrees
    FROM ({{clean_stored}}) WHERE avg_temperature_2m_24h IS NOT NULL
)
SELECT own.location_id, own.date, own.degrees AS temperature_c, count(*) AS neighbours,
       median(other.degrees) AS neighbour_median, own.degrees - neighbour_median AS difference,
       neighbours >= 3 AND round(abs(difference), 3) > 5 AS suspect
FROM days AS own
JOIN ({{location_distances}}) AS pair ON pair.location_id = own.location_id AND distance_km <= 50
JOIN days AS other ON other.location_id = other_id AND other.date = own.date
GROUP BY own.location_id, own.date, own.degrees
