SELECT DISTINCT category FROM silver_products
