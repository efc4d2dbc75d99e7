-- uses: turnover_ordered supplier_versions
WITH compared AS (
    SELECT category, t.master_supplier_id, (t.amount_rub * 100)::HUGEINT AS own,
           (o.amount_rub * 100)::HUGEINT AS other,
           (-o.amount_rub, o.master_supplier_id) < (-t.amount_rub, t.master_supplier_id) AS is_ahead
    FROM turnover_ordered t JOIN turnover_ordered o USING (category)
), placed AS (
    SELECT category, master_supplier_id, own, sum(other) AS whole,
           count(*) FILTER (is_ahead) AS places_ahead, sum(if(is_ahead, other, 0)) AS ahead
    FROM compared GROUP BY ALL
), names AS (
    SELECT master_supplier_id, arg_max(supplier_name, valid_from) AS supplier_name
    FROM supplier_versions WHERE is_current GROUP BY 1
)
SELECT category, places_ahead::INT + 1 AS rank_in_category, master_supplier_id AS supplier_id,
       supplier_name, ((own + 50) // 100)::DECIMAL(28, 0) AS amount_rub,
       (((20000 * own + whole) // nullif(2 * whole, 0))::INT * 0.01)::DECIMAL(9, 2) AS share_pct,
       (((20000 * (ahead + own) + whole) // nullif(2 * whole, 0))::INT * 0.01)::DECIMAL(9, 2)
           AS cum_share_pct,
       5 * ahead < 4 * whole AS in_core_80,
       sum(in_core_80::INT) OVER w::BIGINT AS suppliers_for_80pct,
       count(*) OVER w AS suppliers_total,
       (((sum(own) OVER w + 5000000) // 10000000)::BIGINT * 0.1)::DECIMAL(20, 1)
           AS category_turnover_mln_rub
FROM placed JOIN names USING (master_supplier_id)
WINDOW w AS (PARTITION BY category)
