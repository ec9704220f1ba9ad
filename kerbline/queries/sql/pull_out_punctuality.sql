-- uses: shift_windows
SELECT service_date, uts_depot, count(*) AS shift_count,
    count(*) FILTER (out_delay > 0) AS late_outs, count(*) FILTER (in_delay > 0) AS late_ins,
    avg(out_delay::double) AS mean_out_delay, avg(in_delay::double) AS mean_in_delay
FROM (
    SELECT *,
        (date_diff('minute', scheduled_out, pull_out) + 720 + 2 * 1440) % 1440 - 720 AS out_delay,
        (date_diff('minute', scheduled_in, pull_in) + 720 + 2 * 1440) % 1440 - 720 AS in_delay
    FROM shift_windows
)
GROUP BY ALL
