SELECT * FROM weekly_ops WHERE revenue - cogs - opex < 0
