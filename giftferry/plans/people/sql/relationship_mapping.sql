SELECT relisa AS role_code, relwhose AS related_code, role_name AS role_label, related_role_name AS related_label,
       count(*) AS edge_count,
       if(contains(role_name, 'Empl') OR contains(related_role_name, 'Empl'), 'PersonEmployment', 'Unmapped Location')
           AS target_object
FROM labelled_relations
GROUP BY ALL
