-- The control figures that an export without loss must show.
SELECT region, category, count(*) AS row_count,
       count(*) FILTER (revenue IS NULL OR orders IS NULL OR returns IS NULL) AS incomplete_rows,
       sum(revenue) AS revenue, sum(orders)::BIGINT AS orders, sum(returns)::BIGINT AS returns,
       max(week_start) AS last_week_start
FROM product_data GROUP BY region, category
