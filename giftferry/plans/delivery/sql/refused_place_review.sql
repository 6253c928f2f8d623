WITH tries AS (
    SELECT external_id, error_text, target_id IS NOT NULL AS ok, coalesce(state_name, '') AS state_name,
           coalesce(country_name, '') AS country_name, bool_or(ok) OVER (PARTITION BY external_id) AS ever_ok
    FROM load_attempts WHERE object_type = 'Address'
), refusals AS (
    SELECT error_pattern, state_name, country_name, count(*) AS attempt_count,
           count(DISTINCT external_id) AS address_count, count(DISTINCT external_id) FILTER (NOT ever_ok) AS open_count
    FROM tries JOIN (VALUES ('state is not in the list'), ('country is not in the list')) AS p (error_pattern)
      ON contains(error_text, error_pattern)
    GROUP BY ALL
)
SELECT *,
       (SELECT count(*) FROM tries WHERE ok AND state_name = r.state_name AND country_name = r.country_name)
           AS accepted_count,
       (SELECT country_name FROM tries WHERE ok AND state_name = r.state_name AND '' NOT IN (state_name, country_name)
        GROUP BY country_name ORDER BY count(*) DESC, country_name LIMIT 1) AS usual_country
FROM refusals r
