-- The cleaned payments.
-- uses: cleaned_tables
SELECT * FROM payments_c
