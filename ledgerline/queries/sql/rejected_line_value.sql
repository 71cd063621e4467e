SELECT reason, currency,
    count(*) AS lines,
    count(exact) AS valued_lines,
    coalesce(sum(round(exact, 2) - if(exact % 0.02 = 0.005, 0.01, 0)), 0)::DECIMAL(28, 2)
        AS total_original
FROM (
    SELECT *, if(new_qty > 0, new_qty, NULL) * new_price::DECIMAL(38, 6) AS exact
    FROM {judged_lines}
)
WHERE reason IS NOT NULL
GROUP BY ALL
