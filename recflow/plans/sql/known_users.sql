-- Requested users and whether the model has factors for them.
SELECT DISTINCT r.user_id, u.id IS NOT NULL AS known
FROM requests r LEFT JOIN user_factors u ON u.id = r.user_id
WHERE r.action IN ('recommend_movies', 'similar_users') AND r.user_id IS NOT NULL
