SELECT board_id, src, dst, relationship, price,
    CASE relationship
        WHEN 'AIME' THEN 'aime'
        WHEN 'VOUT' THEN 'vouloir acheter'
        WHEN 'ACHAT'
            THEN 'achat (' || coalesce(regexp_replace(price::VARCHAR, '\.0$', ''), 'null') || ' €)'
        WHEN 'PROPOSE' THEN 'propose'
        ELSE ''
    END AS label
FROM polled_edges JOIN last_usable USING (poll_id)
QUALIFY entry_no = max(entry_no) OVER (PARTITION BY board_id, src, dst, relationship)
