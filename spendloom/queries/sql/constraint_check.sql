-- uses: typed_lines typed_headers typed_receipts typed_cards typed_items typed_quotes
-- uses: unit_dimension
SELECT table_name, rule, violations::BIGINT AS violations FROM (
    SELECT 'po_lines', unnest(['not_null', 'unique_key', 'domain', 'reference']), unnest([
        count(*) - count(order_id || line_no || item_id || qty || price || uom_code
                         || planned_delivery_date || status || updated_at),
        count(order_id || line_no) - count(DISTINCT order_id || '/' || line_no),
        count(*) FILTER (qty <= 0 OR status NOT IN ('active', 'cancelled')),
        count(*) FILTER (order_id NOT IN (SELECT order_id FROM po_headers) AND order_id NOTNULL
                         OR uom_code NOT IN (SELECT uom_code FROM uom) AND uom_code NOTNULL)
    ]) FROM typed_lines
    UNION ALL
    SELECT 'receipts', unnest(['not_null', 'unique_key', 'domain', 'reference']), unnest([
        count(*) - count(receipt_id || order_id || line_no || received_at_utc || qty_received
                         || quality_status || warehouse_code),
        count(receipt_id) - count(DISTINCT receipt_id),
        count(*) FILTER (qty_received <= 0
                         OR quality_status NOT IN ('accepted', 'partially_rejected', 'rejected')),
        count(order_id || line_no) FILTER (NOT EXISTS (
            FROM typed_lines l WHERE l.order_id = r.order_id AND l.line_no = r.line_no))
    ]) FROM typed_receipts r
    UNION ALL
    SELECT 'po_headers', unnest(['not_null', 'reference']), unnest([
        count(*) - count(order_id || supplier_id || ordered_at || currency || order_type),
        count(supplier_id) FILTER (supplier_id NOT IN (SELECT supplier_id FROM supplier_cards))
    ]) FROM typed_headers
    UNION ALL
    SELECT 'supplier_cards',
           unnest(['not_null', 'unique_key', 'domain', 'one_current', 'no_overlap']), unnest([
        count(*) - count(supplier_id || inn || supplier_name || reliability_class || valid_from
                         || valid_to),
        count(supplier_id || valid_from) - count(DISTINCT supplier_id || '/' || valid_from),
        count(*) FILTER (reliability_class NOT IN ('A', 'B', 'C') OR valid_from > valid_to),
        count(supplier_id) FILTER (is_current) - count(DISTINCT supplier_id) FILTER (is_current),
        count(*) FILTER (1 < (
            SELECT count(*) FROM typed_cards o
            WHERE o.supplier_id = c.supplier_id
              AND o.valid_from <= o.valid_to AND c.valid_from <= c.valid_to
              AND o.valid_from <= c.valid_to AND c.valid_from <= o.valid_to))
    ]) FROM typed_cards c
    UNION ALL
    SELECT 'item_cards', unnest(['not_null', 'reference']), unnest([
        count(*) - count(item_id || item_name || category),
        count(uom_code) FILTER (uom_code NOT IN (SELECT uom_code FROM uom))
    ]) FROM typed_items
    UNION ALL
    SELECT 'uom', unnest(['not_null', 'domain']), unnest([
        count(*) - count(uom_code || uom_name || base_uom || factor_to_base),
        count(*) FILTER (factor_to_base <= 0)
    ]) FROM unit_dimension
    UNION ALL
    SELECT 'fx_rates', unnest(['not_null', 'domain']), unnest([
        count(*) - count(currency || rate_date || rate_to_rub), count(*) FILTER (rate_to_rub <= 0)
    ]) FROM typed_quotes
) t(table_name, rule, violations)
