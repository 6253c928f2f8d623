SELECT * FROM research_profile_load ORDER BY external_id LIMIT 100
