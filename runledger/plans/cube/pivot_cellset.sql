-- uses: sales
WITH tuples AS (
    SELECT 2 - grouping(y) - grouping(q) AS date_depth, y, q, 1 - grouping(r_name) AS geo_depth, r_name,
           sum(price)::DOUBLE AS total_price
    FROM (SELECT year(l_shipdate) AS y, quarter(l_shipdate) AS q, r_name, price FROM sales)
    GROUP BY ROLLUP (y, q), ROLLUP (r_name)
), named AS (
    SELECT *, [NULL, '.[All]', concat('.[Year].&[', y, ']'), concat('.[Quarter].&[', y, 'Q', q, ']')] AS dates,
           [NULL, '.[All]', concat('.[Region].&[', replace(r_name, ']', ']]'), ']')] AS places
    FROM tuples
    WHERE total_price IS NOT NULL AND (date_depth < 2 OR y IN (1998, 2001, 2003))
)
SELECT row_number() OVER (ORDER BY date_depth > 0, y NULLS LAST, date_depth, q, geo_depth, r_name NULLS LAST) - 1
           AS position,
       '[Ship Date].[Calendar]' AS date_hierarchy,
       date_hierarchy || dates[date_depth + 2] AS date_member, date_hierarchy || dates[date_depth + 1] AS date_parent,
       '[Customer].[Geography]' AS geo_hierarchy,
       geo_hierarchy || places[geo_depth + 2] AS geo_member, geo_hierarchy || places[geo_depth + 1] AS geo_parent,
       total_price
FROM named
