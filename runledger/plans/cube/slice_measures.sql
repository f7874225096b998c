-- uses: sales
SELECT count(*) AS line_count, avg(units) AS avg_quantity, avg(price) AS avg_price, avg(cost) AS avg_cost,
       sum(cost)::DOUBLE AS total_cost
FROM sales
WHERE year(l_shipdate) = 2001
  AND (c_mktsegment = 'BUILDING' AND o_orderpriority = '3-MEDIUM' AND price >= 50000 AND price < 75000
    OR c_mktsegment = 'MACHINERY' AND o_orderpriority = '1-URGENT' AND price >= 25000 AND price < 50000
    OR c_mktsegment = 'HOUSEHOLD' AND o_orderpriority = '1-URGENT' AND price >= 75000 AND price < 100000)
  AND (n_name IN ('NATION_1', 'NATION_6', 'NATION_11') AND profit >= 25000 AND profit < 75000
    OR n_name IN ('NATION_2', 'NATION_7', 'NATION_12') AND profit >= 25000 AND profit < 100000
    OR n_name IN ('NATION_3', 'NATION_8', 'NATION_13') AND profit >= 0 AND profit < 100000)
