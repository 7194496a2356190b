-- The candidate features in model order.
WITH names AS (
    SELECT ['transactionamt', 'card1', 'card2', 'card3', 'card5', 'addr1', 'addr2', 'dist1', 'dist2']
           || ['c' || n FOR n IN range(1, 15)] || ['d' || n FOR n IN range(1, 16)] || ['v' || n FOR n IN range(1, 340)]
           || [printf('id_%02d', n) FOR n IN range(1, 27) IF n NOT IN (12, 15, 16, 23)]
           || ['id_32', 'degree', 'clustering_coeff', 'component_size'] AS numbers,
           ['productcd', 'card4', 'card6', 'devicetype', 'p_emaildomain', 'r_emaildomain'] AS categories)
SELECT feature, if(list_contains(numbers, feature), 'numeric', 'categorical') AS kind,
       list_position(numbers || categories, feature) AS slot
FROM (SELECT *, unnest(numbers || categories) AS feature FROM names)
