SELECT *, 'unchanged' AS merge_action
FROM (SELECT * FROM changed_dimension INTERSECT SELECT * FROM dim_customer)
UNION ALL
SELECT *, if(customer_key IN (SELECT customer_key FROM dim_customer), 'updated', 'inserted')
FROM (SELECT * FROM changed_dimension EXCEPT SELECT * FROM dim_customer)
