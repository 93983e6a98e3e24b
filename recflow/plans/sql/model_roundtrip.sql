-- A saved and reloaded factor model: exactly the input factors, by side.
SELECT 'user' AS side, CAST(id AS INTEGER) AS id, features FROM user_factors
UNION ALL
SELECT 'item', CAST(id AS INTEGER), features FROM item_factors
