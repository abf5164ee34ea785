-- Every version of every restated report with its span of validity.
WITH versions AS (
    SELECT DISTINCT *, [revenue, discount, budget_revenue, cogs, opex, marketing_spend, fulfillment_cost, orders,
                        budget_orders, headcount] AS measures
    FROM ops_updates
)
SELECT update_id, week_num, region, row_number() OVER w::INT AS version, received_at AS valid_from,
       lead(received_at) OVER w AS valid_to, lead(update_id) OVER w IS NULL AS is_current, revenue,
       revenue - lag(revenue) OVER w AS revenue_change, measures IS DISTINCT FROM lag(measures) OVER w AS changed, note
FROM versions WINDOW w AS (PARTITION BY week_num, region ORDER BY received_at, update_id)
