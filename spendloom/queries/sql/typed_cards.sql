-- Every supplier card typed.
SELECT nullif(COLUMNS(* EXCLUDE (valid_from, valid_to, is_current)), ''),
       try_cast(regexp_extract(COLUMNS(['valid_from', 'valid_to']), '^\d{4}-\d\d-\d\d$') AS DATE),
       coalesce(is_current = '1', false) AS is_current
FROM supplier_cards
