-- uses: typed_headers typed_quotes typed_cards
SELECT * FROM (
    SELECT order_id, supplier_id, currency, order_date, NOT has_lines AS no_lines,
           has_lines AND ifnull(currency != 'RUB', false) AND quotes = 0 AS no_quote,
           has_lines AND cards = 0 AS outside_validity
    FROM (
        SELECT *, order_id IN (SELECT order_id FROM po_lines) AS has_lines,
               (SELECT count(*) FROM typed_quotes q
                WHERE q.currency = h.currency AND rate_date = order_date) AS quotes,
               (SELECT count(*) FROM typed_cards c
                WHERE c.supplier_id = h.supplier_id
                  AND valid_from <= order_date AND order_date <= valid_to) AS cards
        FROM typed_headers h
    )
)
WHERE no_lines OR no_quote OR outside_validity
