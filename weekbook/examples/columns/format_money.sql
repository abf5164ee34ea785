SELECT week_num, region,
       format('₹{:,}', revenue::BIGINT) AS in_full, printf('₹%.2fM', revenue / 1e6) AS in_millions
FROM weekly_ops
