-- uses: sql_audit
SELECT asked_at::DATE AS request_date, reason, count(DISTINCT request_id) AS n_requests,
       count(DISTINCT analyst) AS n_analysts
FROM sql_requests JOIN sql_audit USING (request_id)
GROUP BY ALL
