-- with: order_messages, detail_messages
WITH objects AS (
    SELECT 'order_topic' AS topic, msg_offset, msg_ts, TRY(decode(msg_value)) AS body,
           ['created_at', 'id', 'product_id', 'quantity'] AS names
    FROM order_messages WHERE is_object
    UNION ALL
    SELECT 'detail_topic', msg_offset, msg_ts, TRY(decode(msg_value)), ['id', 'order_id', 'payment', 'total', 'user_id']
    FROM detail_messages WHERE is_object
),
members AS (
    SELECT *, unnest(json_keys(body)) AS field_name, unnest(json_extract(body, '$.*'))::VARCHAR AS written,
           unnest(range(len(json_keys(body)))) AS place
    FROM objects
    UNION ALL
    SELECT *, unnest(names), 'missing', -1 FROM objects
),
fields AS (SELECT * FROM members QUALIFY place = max(place) OVER (PARTITION BY topic, msg_offset, field_name))
SELECT topic, field_name,
       CASE coalesce(written[1], 'n')
           WHEN 'm' THEN 'missing' WHEN 'n' THEN 'null' WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean'
           WHEN '"' THEN 'string' WHEN '[' THEN 'array' WHEN '{' THEN 'object'
           ELSE if(regexp_matches(written, '[.eE]'), 'decimal', 'integer') END AS json_type,
       list_contains(names, field_name) AS declared, count(*) AS messages,
       min(msg_ts) AS first_seen, max(msg_ts) AS last_seen
FROM fields
GROUP BY ALL
