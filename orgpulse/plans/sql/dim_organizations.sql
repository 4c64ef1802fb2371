SELECT id AS organization_id, name, domain, created_at FROM product_orgs
