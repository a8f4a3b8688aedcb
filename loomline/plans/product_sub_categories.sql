SELECT DISTINCT sub_category FROM silver_products
