-- An expression: the id that a shop has after duplicates are merged.
CASE shop_id WHEN 57 THEN 0 WHEN 58 THEN 1 WHEN 10 THEN 11 ELSE shop_id END
