-- uses: line_fact_values receipt_fact
WITH flags AS (
    UNPIVOT (
        SELECT updated_at::DATE AS load_date, COLUMNS('^dq_') FROM line_fact_values
        UNION ALL BY NAME SELECT received_date_msk AS load_date, COLUMNS('^dq_') FROM receipt_fact
    ) ON COLUMNS('^dq_') INTO NAME check_name VALUE is_set
)
SELECT check_name, load_date, count(*) AS rows_checked, count(*) FILTER (is_set) AS defects,
       defects / rows_checked AS defect_share, 0.1::DOUBLE AS threshold,
       10 * defects > rows_checked AS over_threshold,
       lag(defect_share) OVER (PARTITION BY check_name ORDER BY load_date) AS previous_share
FROM flags GROUP BY 1, 2
