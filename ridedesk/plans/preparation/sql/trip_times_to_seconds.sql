SELECT
    trip_id,
    date_trunc('minute', COLUMNS('.*_at$'))
        + to_seconds(round_even(microsecond(COLUMNS('.*_at$')) / 1e6, 0))
FROM trips
