-- uses: typed_lines typed_receipts typed_headers order_defects line_version_history
WITH loads AS (
    SELECT loaded_at, lag(loaded_at, 1, '-infinity') OVER (ORDER BY loaded_at) AS loaded_before
    FROM generate_series(TIMESTAMP '2026-08-05 02:00', TIMESTAMP '2026-08-12 02:00', INTERVAL 1 DAY)
        AS nights(loaded_at)
), line_flags AS (
    SELECT updated_at AS happened_at, row_number() OVER (PARTITION BY original) > 1 AS "D2",
           l.item_id IS NOT NULL AND c.item_id IS NULL AS "D4", no_quote AS "D6",
           u.base_uom != cu.base_uom AS "D8", outside_validity AS "D13"
    FROM typed_lines l LEFT JOIN order_defects USING (order_id)
    LEFT JOIN item_cards c ON c.item_id = l.item_id
    LEFT JOIN uom u ON u.uom_code = l.uom_code LEFT JOIN uom cu ON cu.uom_code = c.uom_code
), receipt_flags AS (
    SELECT received_msk AS happened_at, status = 'cancelled' AS "D10",
           received_msk < ordered_at AS "D11", quality_status = 'partially_rejected' AS "D14"
    FROM (
        SELECT *, (SELECT min(loaded_at) FROM loads WHERE ifnull(loaded_at >= received_msk, true))
            AS known_at
        FROM typed_receipts LEFT JOIN typed_headers USING (order_id)
    ) r
    LEFT JOIN line_version_history v ON v.order_id = r.order_id AND v.line_no = r.line_no
        AND updated_at <= known_at AND ifnull(superseded_at, 'infinity') > known_at
), results AS (
    FROM line_flags UNPIVOT INCLUDE NULLS (failed FOR check_id IN ("D2", "D4", "D6", "D8", "D13"))
    UNION ALL
    FROM receipt_flags UNPIVOT INCLUDE NULLS (failed FOR check_id IN ("D10", "D11", "D14"))
)
SELECT loaded_at::DATE AS load_date, checks.check_id, count(results.check_id) AS rows_checked,
       count(*) FILTER (failed) AS defects
FROM loads CROSS JOIN unnest(['D2', 'D4', 'D6', 'D8', 'D10', 'D11', 'D13', 'D14']) checks(check_id)
LEFT JOIN results ON results.check_id = checks.check_id
    AND ifnull(happened_at, '2000-01-01') > loaded_before
    AND ifnull(happened_at, '2000-01-01') <= loaded_at
GROUP BY ALL
