-- Each board's last poll that has vertices.
SELECT poll_id FROM polled WHERE usable
QUALIFY row_number() OVER (PARTITION BY board_id ORDER BY polled_at DESC, poll_id DESC) = 1
