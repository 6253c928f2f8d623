-- Every load has a sound key, so its distinct keys are as many as its rows.
WITH loads (job, row_count, amount_total) AS (
    SELECT 'staff_user_upsert', count(*), NULL FROM staff_user_upsert
    UNION ALL SELECT 'person_account_load', count(*), NULL FROM person_account_load
    UNION ALL SELECT 'organization_account_load', count(*), NULL FROM organization_account_load
    UNION ALL SELECT 'alumni_parent_links', count(*), NULL FROM alumni_parent_links
    UNION ALL SELECT 'constituent_role_load', count(*), NULL FROM constituent_role_load
    UNION ALL SELECT 'other_name_load', count(*), NULL FROM other_name_load
    UNION ALL SELECT 'household_account_load', count(*), NULL FROM household_account_load
    UNION ALL SELECT 'synthesized_spouse_load', count(*), NULL FROM synthesized_spouse_load
    UNION ALL SELECT 'stale_household_deletes', count(*), NULL FROM stale_household_deletes
    UNION ALL SELECT 'household_member_load', count(*), NULL FROM household_member_load
    UNION ALL SELECT 'address_load', count(*), NULL FROM address_load
    UNION ALL SELECT 'phone_load', count(*), NULL FROM phone_load
    UNION ALL SELECT 'email_load', count(*), NULL FROM email_load
    UNION ALL SELECT 'family_role_pair_load', count(*), NULL FROM family_role_pair_load
    UNION ALL SELECT 'contact_relation_load', count(*), NULL FROM contact_relation_load
    UNION ALL SELECT 'reciprocal_key_update', count(*), NULL FROM reciprocal_key_update
    UNION ALL SELECT 'degree_catalog_load', count(*), NULL FROM degree_catalog_load
    UNION ALL SELECT 'home_credential_load', count(*), NULL FROM home_credential_load
    UNION ALL SELECT 'institution_account_match', count(*), NULL FROM institution_account_match
    UNION ALL SELECT 'external_education_load', count(*), NULL FROM external_education_load
    UNION ALL SELECT 'area_of_study_load', count(*), NULL FROM area_of_study_load
    UNION ALL SELECT 'major_minor_load', count(*), NULL FROM major_minor_load
    UNION ALL SELECT 'linked_employment_load', count(*), NULL FROM linked_employment_load
    UNION ALL SELECT 'unlinked_employment_load', count(*), NULL FROM unlinked_employment_load
    UNION ALL SELECT 'campaign_load', count(*), NULL FROM campaign_load
    UNION ALL SELECT 'source_code_load', count(*), NULL FROM source_code_load
    UNION ALL SELECT 'designation_load', count(*), NULL FROM designation_load
    UNION ALL SELECT 'gift_batch_load', count(*), sum(amount) FROM gift_batch_load
    UNION ALL SELECT 'gift_transaction_load', count(*), sum(amount) FROM gift_transaction_load
    UNION ALL SELECT 'gift_allocation_load', count(*), sum(amount) FROM gift_allocation_load
    UNION ALL SELECT 'gift_soft_credit_load', count(*), sum(amount) FROM gift_soft_credit_load
    UNION ALL SELECT 'commitment_load', count(*), sum(amount) FROM commitment_load
    UNION ALL SELECT 'commitment_schedule_load', count(*), sum(amount) FROM commitment_schedule_load
    UNION ALL SELECT 'scheduled_payment_load', count(*), sum(amount) FROM scheduled_payment_load
    UNION ALL SELECT 'open_writeoff_load', count(*), sum(amount) FROM open_writeoff_load
    UNION ALL SELECT 'closed_payment_load', count(*), sum(amount) FROM closed_payment_load
    UNION ALL SELECT 'payment_allocation_load', count(*), sum(amount) FROM payment_allocation_load
    UNION ALL SELECT 'payment_soft_credit_load', count(*), sum(amount) FROM payment_soft_credit_load
    UNION ALL SELECT 'research_profile_load', count(*), NULL FROM research_profile_load
    UNION ALL SELECT 'wealth_occurrence_load', count(*), sum(amount) FROM wealth_occurrence_load
    UNION ALL SELECT 'note_occurrence_load', count(*), NULL FROM note_occurrence_load
    UNION ALL SELECT 'demographic_assessment_load', count(*), NULL FROM demographic_assessment_load
    UNION ALL SELECT 'rating_assessment_load', count(*), sum(amount) FROM rating_assessment_load
)
SELECT job, row_count, row_count AS key_count, amount_total::DECIMAL(38, 4) AS amount_total FROM loads
