-- uses: usable_cards
WITH RECURSIVE nights AS (
    SELECT DISTINCT nullif(COLUMNS(* EXCLUDE (snapshot_date)), ''), snapshot_date AS valid_from,
           DATE '9999-12-31' AS valid_to, true AS is_current
    FROM supplier_snapshots
    WHERE supplier_id != '' AND supplier_name != '' AND reliability_class IN ('A', 'B', 'C')
), chain AS (
    (
        (FROM usable_cards QUALIFY valid_from = max(valid_from) OVER (PARTITION BY supplier_id))
        UNION ALL
        (FROM nights ANTI JOIN usable_cards USING (supplier_id)
         QUALIFY valid_from = min(valid_from) OVER (PARTITION BY supplier_id))
    )
    UNION ALL
    SELECT n.* FROM chain c JOIN nights n
        ON n.supplier_id = c.supplier_id AND n.valid_from > c.valid_from
    WHERE (n.supplier_name, n.region, n.reliability_class)
          IS DISTINCT FROM (c.supplier_name, c.region, c.reliability_class)
    QUALIFY n.valid_from = min(n.valid_from) OVER (PARTITION BY n.supplier_id)
)
FROM usable_cards ANTI JOIN chain USING (supplier_id, valid_from)
UNION ALL
SELECT * REPLACE (least(valid_to, lead(valid_from) OVER w - 1) AS valid_to,
                  is_current AND lead(valid_from) OVER w IS NULL AS is_current)
FROM chain WINDOW w AS (PARTITION BY supplier_id ORDER BY valid_from)
