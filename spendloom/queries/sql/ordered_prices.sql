-- Every line row that has a price and a header.
-- uses: typed_lines typed_headers
SELECT item_id, uom_code, price::DOUBLE AS price, currency, order_date
FROM typed_lines JOIN typed_headers USING (order_id) WHERE price IS NOT NULL
