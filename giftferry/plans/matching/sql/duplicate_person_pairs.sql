-- DuckDB's levenshtein counts bytes, so one edit is stated as: equal but for one position.
WITH people AS (
    SELECT coreid, corebirthd::DATE AS birth_date, lower(namelast) AS surname, lower(namefirst) AS given
    FROM person_entities JOIN preferred_names ON nameid = coreid
    WHERE year(corebirthd) <> 1900 AND namefirst <> '' AND namelast <> ''
)
SELECT a.coreid AS id_a, b.coreid AS id_b, birth_date, (a.given <> b.given)::INTEGER AS distance
FROM people a JOIN people b USING (birth_date, surname)
WHERE a.coreid < b.coreid AND list_bool_or([
    a.given[:i] = b.given[:i] AND (a.given[i + 2:] IN (b.given[i + 1:], b.given[i + 2:])
        OR a.given[i + 1:] = b.given[i + 2:])
    FOR i IN range(length(a.given) + 1)])
