-- The cleaned geolocation, one row per zip.
-- uses: cleaned_tables
SELECT * FROM geo4
