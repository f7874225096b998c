-- uses: sales
SELECT row_number() OVER (ORDER BY grouping(p_name) DESC, p_name NULLS LAST) - 1 AS position,
       grouping(p_name) = 1 AS is_all, p_name AS member_name, sum(units)::DOUBLE AS quantity
FROM (SELECT p_name, units FROM sales UNION ALL SELECT p_name, NULL FROM part)
GROUP BY ROLLUP (p_name)
QUALIFY position < 50000
