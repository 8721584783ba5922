{{account_cells}},
-- Where each account goes at each split, and the leaf in which that ends for each tree.
moves AS (
    SELECT account_id, node_id,
        CASE WHEN v IS NULL THEN missing_id WHEN v < threshold THEN yes_id ELSE no_id END AS next_id
    FROM cells JOIN tree_nodes ON column_name = feature AND NOT is_leaf
),
roots AS (
    SELECT account_id, unnest((SELECT list(node_id) FROM tree_nodes WHERE node_depth = 0)) AS root
    FROM credit_accounts
),
leaves AS (
    SELECT roots.account_id, tree_no, leaf_value
    FROM roots
    LEFT JOIN moves upper ON upper.account_id = roots.account_id AND upper.node_id = root
    LEFT JOIN moves lower ON lower.account_id = roots.account_id AND lower.node_id = upper.next_id
    JOIN tree_nodes ON tree_nodes.node_id = coalesce(lower.next_id, upper.next_id, root)
),
margins AS (SELECT account_id, sum(leaf_value) AS margin FROM leaves GROUP BY ALL)
