-- Snapshot audit: sizes, order, window/stale/future times, last amounts, non-finite amounts.
SELECT user_id,
    CAST(len(times) AS INTEGER) AS n_times,
    CAST(len(amounts) AS INTEGER) AS n_amounts,
    CASE WHEN len(times) <= 1 THEN true
         ELSE list_bool_and(list_transform(range(1, len(times)), lambda i: times[i] <= times[i + 1])) END AS times_sorted,
    CAST(len(list_filter(times, lambda t: t > epoch_us(as_of) - 300000000 AND t <= epoch_us(as_of))) AS INTEGER) AS in_window,
    CAST(len(list_filter(times, lambda t: t <= epoch_us(as_of) - 300000000)) AS INTEGER) AS stale,
    CAST(len(list_filter(times, lambda t: t > epoch_us(as_of))) AS INTEGER) AS future,
    amounts[greatest(len(amounts) - 3, 1):] AS last_amounts,
    CAST(len(list_filter(amounts, lambda a: NOT isfinite(a))) AS INTEGER) AS non_finite
FROM user_history
