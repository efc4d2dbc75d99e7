-- uses: received_values
SELECT category, master_supplier_id, date_trunc('month', day)::DATE AS month,
       sum(if(kind = 'active', value, 0))::DECIMAL(30, 2) AS ordered_rub,
       sum(if(kind = 'received', value, 0))::DECIMAL(30, 2) AS received_rub,
       sum(if(kind = 'cancelled', value, 0))::DECIMAL(30, 2) AS cancelled_rub
FROM (
    SELECT category, master_supplier_id, received_date_msk AS day, 'received' AS kind, value
    FROM received_values
    UNION ALL SELECT category, master_supplier_id, order_date, status, amount_rub FROM priced_lines
)
GROUP BY ALL
