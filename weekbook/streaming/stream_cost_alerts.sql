-- The alerts raised once the whole feed has arrived.
SELECT DISTINCT update_id, received_at, week_num, region, fulfillment_cost / nullif(orders, 0) AS cost_per_order,
       coalesce(cpo_target, 52) AS cost_limit, cpo_target IS NULL AS is_default
FROM ops_updates LEFT JOIN region_targets USING (week_num, region)
WHERE cost_per_order > cost_limit
