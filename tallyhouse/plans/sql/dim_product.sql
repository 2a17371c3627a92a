SELECT product_id, category, COLUMNS('_(g|cm)$') FROM products
