-- Order-line rows as written, with empty text as null.
SELECT nullif(COLUMNS(*), '') FROM po_lines
