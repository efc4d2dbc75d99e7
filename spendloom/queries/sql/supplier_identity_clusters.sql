-- uses: supplier_master_map
WITH RECURSIVE pairs AS (
    SELECT supplier_id, nullif(inn, '') AS inn FROM supplier_cards WHERE supplier_id != ''
    UNION SELECT supplier_id, nullif(inn, '') FROM supplier_snapshots WHERE supplier_id != ''
), reachable(code, other) AS (
    SELECT supplier_id, supplier_id FROM pairs
    UNION
    SELECT code, b.supplier_id
    FROM reachable JOIN pairs a ON a.supplier_id = other JOIN pairs b ON b.inn = a.inn
)
SELECT code AS supplier_id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size,
       count(DISTINCT p.inn) AS inn_count, count(DISTINCT master_supplier_id) AS master_count
FROM reachable JOIN pairs p ON p.supplier_id = other
LEFT JOIN supplier_master_map m ON m.supplier_id = other
GROUP BY code
