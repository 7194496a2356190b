-- uses: link_keys
SELECT * FROM link_keys
