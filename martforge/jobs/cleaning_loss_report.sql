-- Rows entering and leaving each cleaning step, in order, per table.
-- uses: cleaned_tables
SELECT 'orders' AS table_name, 'delete_inconsistent_orders' AS step, 1 AS step_no,
  (SELECT count(*) FROM shop_orders) AS rows_in, (SELECT count(*) FROM orders_c) AS rows_out
UNION ALL SELECT 'items', 'collapse_items', 1, (SELECT count(*) FROM shop_order_items), (SELECT count(*) FROM items_c)
UNION ALL SELECT 'reviews', 'dedupe_reviews', 1, (SELECT count(*) FROM reviews_s), (SELECT count(*) FROM reviews_d)
UNION ALL SELECT 'reviews', 'drop_missing_keys', 2, (SELECT count(*) FROM reviews_d), (SELECT count(*) FROM reviews_m)
UNION ALL SELECT 'reviews', 'purge_bad_creation_dates', 3, (SELECT count(*) FROM reviews_m), (SELECT count(*) FROM reviews_cd)
UNION ALL SELECT 'reviews', 'purge_bad_answer_timestamps', 4, (SELECT count(*) FROM reviews_cd), (SELECT count(*) FROM reviews_ad)
UNION ALL SELECT 'reviews', 'delete_orphan_reviews', 5, (SELECT count(*) FROM reviews_ad), (SELECT count(*) FROM reviews_c)
UNION ALL SELECT 'geolocation', 'backfill_locations', 1, (SELECT count(*) FROM shop_geolocation), (SELECT count(*) FROM geo2)
UNION ALL SELECT 'geolocation', 'repair_city_names_min', 2, (SELECT count(*) FROM geo2), (SELECT count(*) FROM geo3)
UNION ALL SELECT 'geolocation', 'dedupe_geolocation', 3, (SELECT count(*) FROM geo3), (SELECT count(*) FROM geo4)
UNION ALL SELECT 'geolocation', 'backfill_zip_keys', 4, (SELECT count(*) FROM geo4), (SELECT count(*) FROM geo_c)
UNION ALL SELECT 'translation', 'backfill_categories', 1, (SELECT count(*) FROM shop_category_translation), (SELECT count(*) FROM translation_c)
