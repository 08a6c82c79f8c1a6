-- uses: product_costs_by_span
SELECT * EXCLUDE (span) FROM product_costs_by_span WHERE span = 'running'
