-- Every item card, with empty text as null.
SELECT nullif(COLUMNS(*), '') FROM item_cards
