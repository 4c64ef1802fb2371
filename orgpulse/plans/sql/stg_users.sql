SELECT id AS user_id, organization_id FROM product_users
