-- Each similar-users request with the nearest users by cosine of factors.
WITH nz AS (
    SELECT id, CAST(features AS DOUBLE[]) AS f FROM user_factors
    WHERE list_dot_product(CAST(features AS DOUBLE[]), CAST(features AS DOUBLE[])) > 0
), asked AS (
    SELECT DISTINCT user_id FROM requests WHERE action = 'similar_users' AND user_id IS NOT NULL
), sims AS (
    SELECT a.user_id, n.id AS similar_user_id,
           list_dot_product(q.f, n.f) / (sqrt(list_dot_product(q.f, q.f)) * sqrt(list_dot_product(n.f, n.f))) AS similarity
    FROM asked a JOIN nz q ON q.id = a.user_id JOIN nz n ON n.id <> q.id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, similar_user_id) AS rank FROM sims
)
SELECT q.request_id, q.user_id, CAST(r.rank AS INTEGER) AS rank, r.similar_user_id, r.similarity
FROM requests q JOIN ranked r ON r.user_id = q.user_id AND r.rank <= q.top_n
WHERE q.action = 'similar_users'
