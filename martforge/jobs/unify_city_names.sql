-- The plain spelling with the most rows names all spellings that are linked to it.
WITH RECURSIVE seen AS (
  SELECT city, zip, trim(regexp_replace(strip_accents(lower(city)), '\s+', ' ', 'g')) AS plain FROM (
    SELECT customer_city AS city, customer_zip_code_prefix AS zip FROM shop_customers
    UNION ALL SELECT seller_city, seller_zip_code_prefix FROM shop_sellers
    UNION ALL SELECT geolocation_city, geolocation_zip_code_prefix FROM shop_geolocation) WHERE city IS NOT NULL),
forms AS (SELECT plain, count(*) AS n FROM seen GROUP BY plain),
zips AS (SELECT DISTINCT plain, zip FROM seen),
links AS (
  SELECT DISTINCT a.plain AS a, b.plain AS b FROM zips a JOIN zips b USING (zip)
  WHERE a.plain <> b.plain AND levenshtein(a.plain, b.plain) = 1),
reached AS (SELECT plain AS a, plain AS b FROM forms UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
names AS (SELECT a, arg_min(b, (-n, b)) AS city_name FROM reached JOIN forms ON b = plain GROUP BY a)
SELECT DISTINCT city AS city_spelling, city_name FROM seen JOIN names ON plain = a
