-- uses: valid_receipts priced_lines
WITH lines AS (
    SELECT *, price::DECIMAL(38, 4) * fx_rate_to_rub AS unit_value,
           status = 'active' AND year(order_date) = 2025 AS is_ordered,
           (SELECT ifnull(sum(qty_received), 0) FROM valid_receipts r
            WHERE r.order_id = l.order_id AND r.line_no = l.line_no) - qty AS surplus
    FROM priced_lines l
), goods AS (
    SELECT *, quality_status != 'rejected' AND year(received_date_msk) = 2025 AS is_received
    FROM valid_receipts JOIN lines USING (order_id, line_no)
), entries(category, cause, value) AS (
    SELECT category, if(is_ordered, 'ordered', NULL), qty * unit_value FROM lines
        WHERE year(order_date) = 2025
    UNION ALL SELECT category, if(surplus > 0, 'over', 'under'), surplus * unit_value FROM lines
        WHERE is_ordered
    UNION ALL SELECT category, if(quality_status = 'rejected', 'rejected', 'outside'),
        -qty_received * unit_value FROM goods WHERE is_ordered AND NOT is_received
    UNION ALL SELECT category, status, qty_received * unit_value FROM goods
        WHERE is_received AND NOT is_ordered
    UNION ALL SELECT category, 'received', qty_received * unit_value FROM goods WHERE is_received
)
SELECT category,
       sum(if(cause = 'ordered', value, 0))::DECIMAL(30, 2) AS ordered_rub,
       sum(if(cause = 'under', value, 0))::DECIMAL(30, 2) AS undelivered_rub,
       sum(if(cause = 'over', value, 0))::DECIMAL(30, 2) AS over_delivered_rub,
       sum(if(cause = 'rejected', value, 0))::DECIMAL(30, 2) AS rejected_rub,
       sum(if(cause = 'outside', value, 0))::DECIMAL(30, 2) AS received_in_other_years_rub,
       sum(if(cause = 'active', value, 0))::DECIMAL(30, 2) AS ordered_in_other_years_rub,
       sum(if(cause = 'cancelled', value, 0))::DECIMAL(30, 2) AS on_cancelled_lines_rub,
       sum(if(cause = 'received', value, 0))::DECIMAL(30, 2) AS received_rub
FROM entries GROUP BY category
