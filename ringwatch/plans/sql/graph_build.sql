-- uses: graph_features
SELECT * FROM graph_features
