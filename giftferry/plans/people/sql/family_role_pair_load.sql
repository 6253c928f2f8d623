SELECT DISTINCT role_name, related_role_name, role_name || '-' || related_role_name || '_CCR' AS pair_name,
       role_name <> related_role_name AS create_inverse
FROM labelled_relations
JOIN account_crosswalk a ON a.entity_id = relid AND a.contact_id IS NOT NULL
JOIN account_crosswalk b ON b.entity_id = relrelatid AND b.contact_id IS NOT NULL
WHERE relisagrp = 'f' AND relwhogrp = 'f' AND relisa >= relwhose
  AND role_name || '/' || related_role_name NOT IN (
      'Child/Ex-Wife', 'Daughter/Grandmother', 'Father/Niece', 'Parent/Brother',
      'Parent/Niece', 'Sister/Father', 'Son/Brother', 'Uncle/Aunt')
