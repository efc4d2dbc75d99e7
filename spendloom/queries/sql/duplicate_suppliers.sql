WITH codes AS (
    SELECT inn, supplier_id, last(nullif(supplier_name, '') ORDER BY valid_from) AS supplier_name,
           last(nullif(reliability_class, '') ORDER BY valid_from) AS reliability_class
    FROM supplier_cards WHERE inn != '' AND supplier_id != '' GROUP BY 1, 2
)
SELECT inn, supplier_id, count(*) OVER w AS code_count, supplier_name, reliability_class,
       count(DISTINCT reliability_class) OVER w > 1 AS class_conflict,
       (SELECT count(*) FROM po_headers h WHERE h.supplier_id = codes.supplier_id) AS order_count
FROM codes WINDOW w AS (PARTITION BY inn) QUALIFY code_count > 1
