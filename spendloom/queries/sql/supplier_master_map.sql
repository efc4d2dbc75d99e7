-- uses: usable_cards
WITH codes AS (
    SELECT supplier_id, last(inn ORDER BY valid_from) AS inn, min(valid_from) AS since
    FROM usable_cards GROUP BY ALL
)
SELECT c.supplier_id,
       coalesce(first(o.supplier_id ORDER BY o.since, o.supplier_id), c.supplier_id)
           AS master_supplier_id,
       c.inn,
       master_supplier_id != c.supplier_id AS is_duplicate,
       if(is_duplicate, 'inn', 'self') AS match_rule
FROM codes c LEFT JOIN codes o ON o.inn = c.inn
GROUP BY c.supplier_id, c.inn
