-- uses: graph_edges
SELECT * FROM graph_edges
