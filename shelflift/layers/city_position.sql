-- One position per city name: the smallest, with nulls last.
SELECT DISTINCT ON (city) city, lat AS city_lat, long AS city_long
FROM dim_city
ORDER BY city, lat NULLS LAST, long NULLS LAST
