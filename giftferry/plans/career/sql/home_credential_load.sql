WITH home AS (
    SELECT *, if(schldate < schlcrdate, schldate, schlcrdate) AS earlier,
           if(year(earlier) = 1900, TIMESTAMP '1975-01-01', earlier) AS entered
    FROM degrees_of_persons
    WHERE institution = 'Quillmere College'
), catalog AS (
    SELECT * FROM degree_catalog_load QUALIFY external_id = min(external_id) OVER (PARTITION BY lower(external_id))
)
SELECT schlkey::VARCHAR AS external_id, contact_id, coalesce(c.degree_name, 'Unknown') AS degree_name,
       coalesce(c.degree_type, 'Unknown') AS degree_type, graduation_date, class_year,
       nullif(school_label, '') AS school_name,
       row_number() OVER (PARTITION BY schlid ORDER BY schldegyr NULLS FIRST, schlkey) = 1 AS is_primary,
       if(school_label <> 'Law-No Degree', 'Conferred Degree', NULL) AS status,
       coalesce(if(year(graduation_date) = 1900, DATE '1975-01-01', graduation_date),
                make_date(degree_year, 5, 1), entered::DATE) AS achieved_date,
       if(graduation_date IS NULL,
          concat_ws(' ', nullif(schlcomm, ''), '(Achieved Date is required. Placeholder added)'),
          nullif(schlcomm, '')) AS comments,
       entered AS created_at, if(schldate < schlcrdate, schlcrdate, schldate) AS modified_at
FROM home LEFT JOIN catalog c ON lower(c.external_id) = lower(schldegree)
