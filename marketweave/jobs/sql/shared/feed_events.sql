-- Each feed line that is not blank, with its event fields.
SELECT file_name, line_no, batch_no, line, doc IS NULL AS broken,
    CASE WHEN regexp_full_match(stamp, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
            THEN make_timestamp(epoch_us(try_cast(stamp AS TIMESTAMPTZ)))
        WHEN regexp_full_match(stamp, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?')
            THEN try_cast(stamp AS TIMESTAMP)
    END AS event_time,
    doc ->> 'user_id' AS user_id,
    doc ->> 'user_city' AS user_city,
    doc ->> 'product_id' AS product_id,
    doc ->> 'product_cat' AS product_cat,
    doc ->> 'seller_id' AS seller_id,
    doc ->> 'action_type' AS action_type,
    CASE WHEN json_type(doc, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> 'price' AS DOUBLE)
    END AS price
FROM (
    SELECT *, doc ->> 'timestamp' AS stamp
    FROM (
        SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS doc
        FROM feed_lines WHERE regexp_matches(line, '\S')))
