-- uses: unit_dimension typed_lines typed_items ordered_prices
SELECT u.uom_code, u.base_uom, u.factor_to_base::DECIMAL(12, 4) AS factor_to_base,
       count(l.uom_code) AS raw_rows, count(*) FILTER (qty != round(qty)) AS fractional_rows,
       count(DISTINCT (order_id, line_no, l.item_id)) FILTER (card.base_uom != u.base_uom)
           AS incompatible_lines,
       (SELECT median(price) FROM ordered_prices p
        WHERE currency = 'RUB' AND p.uom_code = u.uom_code) AS median_price_rub
FROM unit_dimension u LEFT JOIN typed_lines l ON l.uom_code = u.uom_code
LEFT JOIN typed_items i ON i.item_id = l.item_id LEFT JOIN uom card ON card.uom_code = i.uom_code
GROUP BY 1, 2, 3
