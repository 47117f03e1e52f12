SELECT DISTINCT p.brand, p.category
FROM products p JOIN brand_rules r ON p.brand = r.brand
WHERE NOT COALESCE(list_contains(r.categories, p.category), FALSE)
