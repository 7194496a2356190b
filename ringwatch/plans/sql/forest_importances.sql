-- uses: forest_nodes
WITH nodes AS (SELECT *, 2 * legit * fraud / (legit + fraud) AS mass FROM forest_nodes),
     gains AS (
         SELECT p.tree_id, p.feature, p.mass - l.mass - r.mass AS gain, sum(gain) OVER (PARTITION BY p.tree_id) AS total
         FROM nodes p
         JOIN nodes l ON l.tree_id = p.tree_id AND l.node = p.left_child
         JOIN nodes r ON r.tree_id = p.tree_id AND r.node = p.right_child),
     shares AS (
         SELECT feature,
                sum(if(total > 0, gain / total, 0)) / (SELECT count(DISTINCT tree_id) FROM gains WHERE total > 0) AS importance
         FROM gains GROUP BY feature)
SELECT feature, row_number() OVER (ORDER BY importance DESC, feature)::INT AS importance_rank, importance,
       feature IN ('degree', 'clustering_coeff', 'component_size') AS is_graph_feature
FROM shares
QUALIFY importance_rank <= 8
