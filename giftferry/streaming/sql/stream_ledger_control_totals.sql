SELECT coalesce(strftime(gifteffdat, '%Y-%m'), 'unknown') AS period, coalesce(gifttype, '') AS gifttype,
       count(*) AS line_count, coalesce(sum(giftamount), 0) AS amount,
       count(*) FILTER (giftcrdate::DATE - gifteffdat::DATE > 30) AS late_lines, max(giftcrdate) AS last_entered_at
FROM trimmed_gifts
GROUP BY 1, 2
