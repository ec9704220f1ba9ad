-- uses: best_reading_per_second, shift_windows
SELECT bus_id, ts::date AS move_date, count(DISTINCT ts) AS moving_seconds, count(DISTINCT file_name) AS file_count,
    min(ts) AS first_ts, max(ts) AS last_ts, max(speed) * (3600 / 5280) AS max_speed
FROM best_reading_per_second r
WHERE bus_id IS NOT NULL AND speed > 0
  AND NOT EXISTS (FROM shift_windows s WHERE s.bus_id = r.bus_id AND ts BETWEEN pull_out AND pull_in)
GROUP BY ALL
