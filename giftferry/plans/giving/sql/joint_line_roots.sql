WITH RECURSIVE walk (giftkey, pointer, visited) AS (
    SELECT giftkey, giftjntkey, [giftkey] FROM trimmed_gifts WHERE giftjntkey > 5000
    UNION ALL
    SELECT w.giftkey, g.giftjntkey, list_append(visited, g.giftkey)
    FROM walk w JOIN trimmed_gifts g ON g.giftkey = pointer
    WHERE g.giftjntkey > 5000 AND NOT list_contains(visited, g.giftkey)
), longest AS (
    SELECT giftkey, arg_max(pointer, len(visited)) AS pointer, max(len(visited)) AS steps FROM walk GROUP BY giftkey
)
SELECT w.giftkey,
       CASE WHEN g.giftkey IS NULL THEN 'dangling' WHEN g.giftjntkey > 5000 THEN 'cycle'
            WHEN g.giftjntkey IN (0, 1) THEN 'primary' ELSE 'invalid' END AS outcome,
       if(outcome = 'primary', g.giftkey, NULL) AS root_giftkey,
       if(outcome = 'primary', g.giftallkey, NULL) AS root_xid,
       if(outcome = 'primary', steps, NULL) AS hops
FROM longest w LEFT JOIN trimmed_gifts g ON g.giftkey = pointer
