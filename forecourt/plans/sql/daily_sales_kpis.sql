-- with: message_pairs
WITH days AS (SELECT view_date FROM message_pairs UNION SELECT DATE '2024-07-01'),
grid AS (SELECT view_date, unnest(['none', 'models', 'categories', 'both']) AS selection FROM days)
SELECT g.view_date, selection, coalesce(sum(quantity), 0)::BIGINT AS sold, coalesce(sum(total), 0)::BIGINT AS revenue
FROM grid g
LEFT JOIN message_pairs p
    ON p.view_date = g.view_date
    AND (selection IN ('none', 'categories') OR model IN ('Tessary', 'Orlune', 'Vantrel'))
    AND (selection IN ('none', 'models') OR category IN ('Saloon', 'Roadster'))
GROUP BY ALL
