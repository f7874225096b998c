WITH places AS (
    SELECT '[All]' AS top,
           '[Region].&[' || replace(r_name, ']', ']]') || ']' AS region,
           '[Nation].&[' || replace(n_name, ']', ']]') || ']' AS nation,
           '[Customer].&[' || c_custkey || ']' AS customer,
           try_cast(o_totalprice::VARCHAR AS DECIMAL(18, 2)) AS price
    FROM region
    LEFT JOIN nation ON n_regionkey = r_regionkey
    LEFT JOIN customer ON c_nationkey = n_nationkey
    LEFT JOIN orders ON o_custkey = c_custkey
), members AS (
    SELECT unnest([top, region, nation, customer]) AS member, unnest([NULL, top, region, nation]) AS parent,
           unnest([0, 1, 2, 3]) AS depth, price
    FROM places
)
SELECT '[Customer].[Geography].' || member AS member_unique_name,
       '[Customer].[Geography].' || parent AS parent_unique_name,
       '[Customer].[Geography]' AS hierarchy_unique_name, depth, sum(price)::DOUBLE AS total_price
FROM members
WHERE member IS NOT NULL
GROUP BY ALL
