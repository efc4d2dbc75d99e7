-- Each distinct message with the top-level fields of its payload, sorted by JSON type.
WITH messages AS (
    SELECT DISTINCT topic, partition_no, offset_no,
           make_timestamp(epoch_us(arrived_at)) AS arrived_at,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
                THEN payload END AS body
    FROM wms_messages
), fields AS (
    SELECT *, map_entries(body::JSON::MAP(VARCHAR, JSON)) AS entries FROM messages
)
SELECT topic, partition_no, offset_no, arrived_at, body IS NOT NULL AS is_json,
       map_from_entries([(f.key, f.value ->> '$') FOR f IN entries
                         IF json_type(f.value) = 'VARCHAR']) AS texts,
       map_from_entries([(f.key, try_cast(f.value ->> '$' AS INT)) FOR f IN entries
                         IF json_type(f.value) LIKE '%BIGINT']) AS integers,
       map_from_entries([(f.key, try_cast(f.value ->> '$' AS DECIMAL(18, 4))) FOR f IN entries
                         IF regexp_full_match(f.value, '-?\d+(\.\d{1,4}0*)?')]) AS numbers,
       map_from_entries([(f.key, try_cast(f.value ->> '$' AS TIMESTAMP)) FOR f IN entries
                         IF regexp_full_match(f.value,
                             '"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?Z"')]) AS times
FROM fields
