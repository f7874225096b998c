-- Every line item with its dimensions, exact amounts and tiers. Amounts are rounded as they are written.
WITH amounts AS (
    SELECT *,
           try_cast(l_quantity::VARCHAR AS DECIMAL(19, 2)) AS units,
           try_cast(l_extendedprice::VARCHAR AS DECIMAL(19, 2)) AS price,
           price * try_cast(l_tax::VARCHAR AS DECIMAL(18, 2)) AS tax,
           price * try_cast(l_discount::VARCHAR AS DECIMAL(18, 2)) AS discount,
           units * try_cast(p_retailprice::VARCHAR AS DECIMAL(18, 2)) AS cost,
           price - discount - cost AS profit
    FROM lineitem
    LEFT JOIN part ON p_partkey = l_partkey
    LEFT JOIN orders ON o_orderkey = l_orderkey
    LEFT JOIN customer ON c_custkey = o_custkey
    LEFT JOIN nation ON n_nationkey = c_nationkey
    LEFT JOIN region ON r_regionkey = n_regionkey
)
SELECT *,
       CASE WHEN price >= 100000 THEN '100k+' WHEN price >= 75000 THEN '75-100k' WHEN price >= 50000 THEN '50-75k'
            WHEN price >= 25000 THEN '25-50k' WHEN price >= 0 THEN '0-25k'
            WHEN price < 0 THEN 'negative' END AS price_tier,
       CASE WHEN profit >= 100000 THEN '100k+' WHEN profit >= 75000 THEN '75-100k' WHEN profit >= 50000 THEN '50-75k'
            WHEN profit >= 25000 THEN '25-50k' WHEN profit >= 0 THEN '0-25k'
            WHEN profit < 0 THEN 'negative' END AS profit_tier
FROM amounts
