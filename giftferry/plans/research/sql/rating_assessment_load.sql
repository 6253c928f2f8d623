SELECT 'rtng_' || rowkey AS external_id, account_id, profile_id, 'Rating' AS assessment_type,
       s.label AS rating_status, a.label AS ask_rating, c.label AS cultivation_level, l1.label AS custom_lookup,
       l2.label AS planned_giving_rating, source_label AS data_source, s.code AS inclination,
       if(ratecamp IN (SELECT external_id FROM campaign_load), ratecamp, NULL) AS campaign,
       ratecampyr AS campaign_year, rateaskamt AS amount, ratedate1 AS assessed_at, ratecomm AS extended_summary,
       ratebegin AS research_start, ratebegin AS research_end, (rateflag = 'Y') IS TRUE AS is_active,
       crdate AS created_at, moddate AS modified_at
FROM profiled_research
LEFT JOIN code_labels s ON s.list = 'rating_status' AND s.code = ratestatus
LEFT JOIN code_labels a ON a.list = 'donor_rating' AND a.code = rateaskrat
LEFT JOIN code_labels c ON c.list = 'cultivation' AND c.code = ratecultiv
LEFT JOIN code_labels l1 ON l1.list = 'rating_lookup1' AND l1.code = ratelook1
LEFT JOIN code_labels l2 ON l2.list = 'rating_lookup2' AND l2.code = ratelook2
WHERE source_table = 'rating'
