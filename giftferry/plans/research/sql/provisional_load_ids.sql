SELECT external_id, row_number() OVER (ORDER BY external_id) AS ordinal, 'MOCK-' || ordinal AS provisional_id
FROM research_profile_load
