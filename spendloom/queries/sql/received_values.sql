-- Receipts that were not rejected, with their line and their exact value in roubles.
-- uses: valid_receipts priced_lines
SELECT *, qty_received::DECIMAL(38, 4) * price * fx_rate_to_rub AS value
FROM valid_receipts JOIN priced_lines USING (order_id, line_no)
WHERE quality_status != 'rejected'
