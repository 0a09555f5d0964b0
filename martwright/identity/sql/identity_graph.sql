WITH RECURSIVE logins AS (
    SELECT DISTINCT 'anonymous_id:' || anonymous_id AS browser, 'email:' || customer_email AS person
    FROM stg_web_events
    WHERE anonymous_id IS NOT NULL AND customer_email IS NOT NULL
), links(a, b) AS (
    SELECT browser, person FROM logins UNION ALL SELECT person, browser FROM logins
), roots AS (
    -- An address that shares a browser with a smaller one cannot name a cluster.
    SELECT person
    FROM (SELECT person, min(person) OVER (PARTITION BY browser) AS smallest FROM logins)
    GROUP BY person
    HAVING min(smallest) = person
), reach(root, node) AS (
    SELECT person, person FROM roots
    UNION SELECT root, b FROM reach JOIN links ON a = node
), labelled AS (
    SELECT split_part(node, ':', 1) AS id_kind, substr(node, strpos(node, ':') + 1) AS id_value,
           substr(min(root), length('email:') + 1) AS cluster_id
    FROM reach
    GROUP BY node
)
SELECT *, count(*) FILTER (id_kind = 'email') OVER (PARTITION BY cluster_id) AS email_count,
       count(*) FILTER (id_kind <> 'email') OVER (PARTITION BY cluster_id) AS device_count
FROM labelled
