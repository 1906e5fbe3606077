WITH distances AS (
    SELECT s.user_id, c.user_id AS neighbour_id, c.city,
           2 * 6371 * asin(least(1, sqrt(
               pow(sin(radians(c.lat - s.lat) / 2), 2)
               + cos(radians(s.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lng - s.lng) / 2), 2)
           ))) AS distance_km
    FROM located s JOIN located c ON c.lat BETWEEN s.lat - 0.5 AND s.lat + 0.5
    WHERE s.city IS NULL AND c.city <> ''
), tied AS (
    SELECT * FROM distances WHERE distance_km <= 50
    QUALIFY distance_km <= min(distance_km) OVER (PARTITION BY user_id) + 1e-6
)
SELECT user_id, neighbour_id, tied.city, distance_km
FROM located LEFT JOIN tied USING (user_id) WHERE located.city IS NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY neighbour_id) = 1
