-- uses: typed_receipts
SELECT DISTINCT * FROM typed_receipts
WHERE COLUMNS(*) IS NOT NULL AND qty_received > 0
  AND quality_status IN ('accepted', 'partially_rejected', 'rejected')
