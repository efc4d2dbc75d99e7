-- Turnover gap and flagged share of the builds that see the line rows from before a time.
-- uses: flagged_versions
WITH builds(build, limit_at) AS (VALUES
    ('full', TIMESTAMP 'infinity'), ('yesterday', '2026-08-12'),
    ('tonight', '2026-08-12 02:00:01'), ('last_night', '2026-08-11 02:00:01')
), source AS (
    SELECT build, sum(round(qty::DECIMAL(38, 4) * price * rate_to_rub, 2)) AS expected
    FROM builds, line_version_history JOIN typed_headers h USING (order_id)
    JOIN daily_rates r ON r.currency = h.currency AND rate_date = order_date
    WHERE status = 'active' AND updated_at < limit_at AND ifnull(superseded_at >= limit_at, true)
    GROUP BY build
)
SELECT build,
       abs(sum(if(status = 'active', amount_rub, 0)) - expected) / nullif(abs(expected), 0) AS gap,
       avg((dq_item_unknown OR dq_uom_incompatible OR dq_fx_suspect OR dq_supplier_scd_gap)::INT)
           AS flagged
FROM builds LEFT JOIN source USING (build)
LEFT JOIN flagged_versions ON updated_at < limit_at AND ifnull(superseded_at >= limit_at, true)
GROUP BY build, expected
