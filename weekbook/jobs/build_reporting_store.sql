-- The control figures of the reporting store.
WITH shares AS (SELECT weight / sum(weight) OVER () AS share FROM category_params WHERE weight IS NOT NULL),
pieces AS (SELECT revenue, unnest((SELECT list(share) FROM shares)) AS share FROM weekly_ops),
grid AS (
    SELECT base_rev, unnest(generate_series(1, (SELECT max(week_num) FROM weekly_ops))) AS week_num FROM region_params
),
controls(dataset, forms, row_count, control_total) AS (
    SELECT 'ops', ['csv', 'table'], count(*), sum(revenue - cogs - opex) FROM weekly_ops
    UNION ALL
    SELECT 'categories', ['csv', 'table'], count(*), sum(printf('%.0f', revenue * share)::DOUBLE) FROM pieces
    UNION ALL
    SELECT 'targets', ['csv', 'table'], count(*),
           sum(printf('%.0f', base_rev * (1 + (week_num - 1) * 0.007::DOUBLE) * 0.98::DOUBLE)::DOUBLE) FROM grid
    UNION ALL
    SELECT 'summary', ['view'], count(DISTINCT week_num), sum(revenue) FROM weekly_ops
)
SELECT dataset, unnest(forms) AS form, row_count, control_total FROM controls
