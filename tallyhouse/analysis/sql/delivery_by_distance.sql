WITH places AS (
    SELECT geolocation_zip_code_prefix AS postcode,
        radians(avg(geolocation_lat)) AS lat, radians(avg(geolocation_lng)) AS lng
    FROM raw_geolocation
    WHERE geolocation_lat BETWEEN -90 AND 90 AND geolocation_lng BETWEEN -180 AND 180
    GROUP BY ALL
),
trips AS (
    SELECT DISTINCT order_id, seller_id, delivery_days, is_late,
        sin(a.lat) * sin(b.lat) + cos(a.lat) * cos(b.lat) * cos(a.lng - b.lng) AS cosine
    FROM sales
    LEFT JOIN places a ON a.postcode = seller_zip_code_prefix
    LEFT JOIN places b ON b.postcode = customer_zip_code_prefix
    WHERE in_period
)
SELECT (floor(6371 * acos(round(cosine, 14)) / 250) * 250)::INT AS band_km, count(*) AS shipments,
    avg(delivery_days) AS average_delivery_days, avg(is_late) AS late_rate
FROM trips GROUP BY ALL
