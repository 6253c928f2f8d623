-- Edges both of whose roles are known.
SELECT r.*, a.label AS role_name, b.label AS related_role_name
FROM trimmed_relation r
JOIN code_labels a ON a.list = 'relationships' AND a.code = relisa
JOIN code_labels b ON b.list = 'relationships' AND b.code = relwhose
