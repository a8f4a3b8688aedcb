SELECT name, country, position FROM dim_employees WHERE position = 'Sales Associate'
