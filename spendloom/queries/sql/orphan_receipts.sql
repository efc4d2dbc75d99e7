-- uses: first_arrivals line_version_history
WITH loads AS (
    SELECT order_id, line_no, (min(updated_at) + INTERVAL '21:59:59')::DATE AS released_on
    FROM line_version_history GROUP BY ALL
)
SELECT topic, partition_no, offset_no, order_id, line_no, arrived_at,
       if(released_on IS NULL, 'parked', 'released') AS outcome, released_on
FROM first_arrivals LEFT JOIN loads USING (order_id, line_no)
WHERE ifnull(released_on + INTERVAL 2 HOUR > arrived_at + INTERVAL 3 HOUR, true)
