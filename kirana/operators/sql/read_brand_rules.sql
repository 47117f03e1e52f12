SELECT DISTINCT brand, category FROM (SELECT brand, unnest(categories) AS category FROM brand_rules)
