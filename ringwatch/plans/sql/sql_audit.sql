WITH tokenized AS (
         SELECT request_id, sql_text,
                regexp_extract_all(sql_text, '(?s)--[^\r\n]*|/\*.*?\*/|''[^'']*''|"[^"]*"|/\*|[^-/''"]+|.') AS tokens
         FROM (SELECT DISTINCT request_id, sql_text FROM sql_requests)),
     masked AS (
         SELECT *, array_to_string([CASE WHEN t[1:2] IN ('--', '/*') THEN ' ' WHEN t[1] IN ('''', '"') THEN '?' ELSE t END
                                    FOR t IN tokens], '') AS code
         FROM tokenized),
     cut AS (SELECT *, [p FOR p IN string_split(code, ';') IF regexp_matches(p, '[^[:space:]]')] AS pieces FROM masked),
     judged AS (
         SELECT request_id,
                CASE WHEN list_has_any(tokens, ['/*', '''', '"']) THEN 'unclosed'
                     WHEN coalesce(len(pieces), 0) = 0 THEN 'empty'
                     WHEN len(pieces) > 1 THEN 'multiple'
                     WHEN NOT regexp_matches(pieces[1], '(?i)^[[:space:](]*(select|with)\b') THEN 'not_select'
                     WHEN regexp_matches(upper(sql_text), 'INTO OUTFILE|PG_READ_FILE|PG_WRITE_FILE|COPY |\\COPY') THEN 'keyword'
                     WHEN regexp_matches(pieces[1], '(?i)\b(insert|update|delete|merge|drop|truncate|into)\b') THEN 'writes'
                     ELSE 'ok' END AS reason
         FROM cut)
SELECT request_id, reason = 'ok' AS allowed, reason FROM judged
