-- The interactions with their times as plain UTC timestamps.
SELECT * REPLACE (
    make_timestamp(epoch_us(event_time)) AS event_time,
    make_timestamp(epoch_us(arrived_at)) AS arrived_at)
FROM interactions
