SELECT * FROM silver_lines
