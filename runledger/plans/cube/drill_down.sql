-- uses: sales
WITH members AS (
    SELECT (2 - grouping(ship_year) - grouping(ship_quarter))::INT AS depth, ship_year, ship_quarter,
           sum(units)::DOUBLE AS quantity
    FROM (SELECT year(l_shipdate)::INT AS ship_year, quarter(l_shipdate)::INT AS ship_quarter, units FROM sales)
    GROUP BY ROLLUP (ship_year, ship_quarter)
)
SELECT row_number() OVER (ORDER BY depth > 0, ship_year NULLS LAST, depth, ship_quarter) - 1 AS position, *
FROM members
WHERE quantity IS NOT NULL AND (depth < 2 OR ship_year IN (1998, 2001, 2003))
