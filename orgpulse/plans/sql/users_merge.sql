WITH newest AS (
    SELECT DISTINCT ON (id) * FROM user_updates ORDER BY id, changed_at DESC, change_id DESC
)
SELECT id, organization_id, name, email, status, is_deactivated, 'unchanged' AS origin
FROM product_users
ANTI JOIN newest USING (id)
UNION ALL
SELECT
    id, organization_id, name, email, status, is_deactivated,
    if(id IN (SELECT id FROM product_users), 'updated', 'inserted')
FROM newest
WHERE NOT is_deleted
