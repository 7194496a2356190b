-- uses: sql_audit
SELECT allowed, reason, count(*) AS n_requests FROM sql_audit GROUP BY allowed, reason
