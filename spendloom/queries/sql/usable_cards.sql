-- uses: typed_cards
SELECT * FROM typed_cards
WHERE supplier_id IS NOT NULL AND supplier_name IS NOT NULL
  AND reliability_class IN ('A', 'B', 'C') AND valid_from <= valid_to
