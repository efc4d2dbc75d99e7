-- uses: portal_pages
WITH winners AS (
    SELECT record, json_extract(record, '$.prices[*]') AS prices
    FROM (SELECT *, unnest(records) AS record, generate_subscripts(records, 1) AS place
          FROM portal_pages WHERE endpoint = 'contracts')
    WHERE (record ->> 'id') IS NOT NULL AND try_cast(record ->> 'updatedAt' AS TIMESTAMPTZ) NOTNULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY record ->> 'id'
        ORDER BY try_cast(record ->> 'updatedAt' AS TIMESTAMPTZ) DESC, fetched_at DESC,
                 run_id DESC, pass_no DESC, page_no DESC, place DESC)
)
SELECT record ->> 'id' AS contract_id, entry_no::INT AS entry_no,
       record ->> 'supplierId' AS supplier_id, record ->> 'currency' AS currency,
       try_cast(record ->> 'validFrom' AS DATE) AS valid_from,
       try_cast(ifnull(record ->> 'validTo', '9999-12-31') AS DATE) AS valid_to,
       entry ->> 'itemId' AS item_id, entry ->> 'description' AS description,
       entry ->> 'uom' AS uom_code, try_cast(entry ->> 'price' AS DECIMAL(18, 4)) AS price
FROM (SELECT record, unnest(prices) AS entry, generate_subscripts(prices, 1) AS entry_no
      FROM winners)
