-- One row per payment and numeric candidate feature, nulls included.
-- uses: wide_transactions, wide_identity, graph_features
SELECT transactionid, feature, value
FROM (SELECT transactionid,
             COLUMNS('^(transactionamt|card[1235]|addr.|dist.|[cdv][0-9]+|degree|clustering_coeff|component_size)$')::DOUBLE,
             COLUMNS('^id_(0.|1[0134789]|2[012456]|32)$')
      FROM wide_transactions LEFT JOIN wide_identity USING (transactionid) JOIN graph_features USING (transactionid))
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (transactionid))))
