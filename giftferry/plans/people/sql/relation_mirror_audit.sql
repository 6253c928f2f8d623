SELECT e.relkey, e.relrevkey, e.relid, e.relrelatid, e.relisa, e.relwhose,
       CASE WHEN e.relrevkey IS NULL OR e.relrevkey = 0 THEN 'no_mirror_key'
            WHEN m.relkey IS NULL THEN 'mirror_lost'
            WHEN m.relrevkey IS DISTINCT FROM e.relkey THEN 'not_mutual'
            WHEN [m.relid, m.relrelatid] IS DISTINCT FROM [e.relrelatid, e.relid] THEN 'other_ends'
            WHEN [m.relisa, m.relwhose] IS DISTINCT FROM [e.relwhose, e.relisa] THEN 'other_roles' END AS reason
FROM trimmed_relation e
LEFT JOIN trimmed_relation m ON m.relkey = e.relrevkey
WHERE e.relid <> '' AND e.relrelatid <> '' AND reason IS NOT NULL
