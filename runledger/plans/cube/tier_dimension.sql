-- uses: sales
SELECT price_tier, profit_tier, count(*) AS line_count, sum(price)::DOUBLE AS total_price,
       sum(profit)::DOUBLE AS total_profit
FROM sales
GROUP BY ALL
