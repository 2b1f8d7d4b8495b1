-- Three scaled features per order from its line items.
SELECT id, features
FROM (
    SELECT l_orderkey AS id,
           [sum(l_quantity) / 50.0, sum(l_extendedprice) / 100000.0, avg(l_discount) * 50.0] AS features
    FROM lineitem
    GROUP BY l_orderkey
)
WHERE list_bool_and(list_transform(features, lambda x: coalesce(isfinite(x), false)))
