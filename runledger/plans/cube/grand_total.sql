-- uses: sales
SELECT count(*) AS line_count, sum(units)::DOUBLE AS total_quantity, avg(profit / nullif(units, 0)) AS avg_unit_profit
FROM sales
