-- uses: unit_dimension supplier_versions receipt_fact otif_mart
SELECT table_name, row_count, ifnull(control, 0)::DECIMAL(38, 6) AS control_sum FROM (
    SELECT 'dim_uom', count(*), sum(factor_to_base)::DECIMAL(38, 6) FROM unit_dimension
    UNION ALL SELECT 'map_supplier_master', count(*), count(*) FILTER (is_duplicate)
        FROM supplier_master_map
    UNION ALL SELECT 'dim_supplier', count(*), count(*) FILTER (is_current) FROM supplier_versions
    UNION ALL SELECT 'dim_item', count(*), count(*) FILTER (is_in_catalog) FROM item_dimension
    UNION ALL SELECT 'fx_rate_daily', count(*), sum(rate_to_rub) FROM daily_rates
    UNION ALL SELECT 'fct_po_line', count(*), sum(amount_rub)::DECIMAL(38, 6) FROM priced_lines
    UNION ALL SELECT 'fct_receipt', count(*), sum(qty_received)::DECIMAL(38, 6) FROM receipt_fact
    UNION ALL SELECT 'mart_otif_line', count(*), sum(qty_ordered)::DECIMAL(38, 6) FROM otif_mart
) t(table_name, row_count, control)
