SELECT * REPLACE (factor_to_base::DECIMAL(18, 4) AS factor_to_base) FROM uom
