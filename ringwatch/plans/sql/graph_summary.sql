-- uses: link_keys, graph_edges, neighbors, hub_groups
SELECT (SELECT count(*) FROM link_keys) AS n_nodes,
       (SELECT count(*) FROM graph_edges) AS n_edges,
       (SELECT count(*) FROM graph_edges WHERE len(shared) = 2) AS n_double_edges,
       (SELECT count(*) FROM link_keys ANTI JOIN neighbors USING (transactionid)) AS n_isolated,
       (SELECT count(*) FROM hub_groups) AS n_skipped_groups
