-- uses: sales
SELECT grouping(price_tier) = 1 AS tier_all, price_tier,
       grouping(r_name) = 1 AS region_all, r_name AS region_name,
       grouping(c_mktsegment) = 1 AS segment_all, c_mktsegment AS segment,
       sum(price)::DOUBLE AS total_price, sum(tax)::DOUBLE AS total_tax, sum(discount)::DOUBLE AS total_discount
FROM sales
GROUP BY CUBE (price_tier, r_name, c_mktsegment)
HAVING coalesce(total_price, total_tax, total_discount) IS NOT NULL
