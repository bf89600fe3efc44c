-- with: message_pairs
SELECT view_date, 'model' AS facet, model AS option_value FROM message_pairs
UNION
SELECT view_date, 'category', category FROM message_pairs
UNION
SELECT view_date, 'category_for_models', category FROM message_pairs WHERE model IN ('Tessary', 'Orlune', 'Vantrel')
