-- DuckDB's edit distance counts bytes, so it only narrows the pairs; characters are compared after.
WITH near AS MATERIALIZED (
    SELECT g.email AS a, crm_id, c.email AS b, order_count + refund_count AS order_count
    FROM guest_buyers g
    JOIN stg_customers c ON abs(length(g.email) - length(c.email)) <= 1
        AND levenshtein(g.email, c.email) <= 4
    WHERE g.email <> ''
)
SELECT a AS guest_email, crm_id, b AS crm_email, order_count,
       count(*) OVER (PARTITION BY a) AS candidate_count
FROM near
WHERE list_bool_or([
    left(a, i) = left(b, i) AND (substr(a, i + 2) IN (substr(b, i + 1), substr(b, i + 2))
                                 OR substr(a, i + 1) = substr(b, i + 2))
    FOR i IN range(length(a) + 1)])
