SELECT product_data.*, coalesce(return_rate, 0.05) AS return_rate, category_params.category IS NOT NULL AS is_known
FROM product_data LEFT JOIN category_params USING (category)
