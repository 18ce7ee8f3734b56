-- One raw geolocation row per zip, the smallest by the other columns.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY
    geolocation_lat NULLS FIRST, geolocation_lng NULLS FIRST, geolocation_city NULLS FIRST,
    geolocation_state NULLS FIRST) AS rn FROM shop_geolocation) WHERE rn = 1
