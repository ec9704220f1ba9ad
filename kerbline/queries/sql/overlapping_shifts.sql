-- uses: shift_windows
SELECT a.row_id AS row_id_a, b.row_id AS row_id_b, a.bus_id,
    greatest(a.pull_out, b.pull_out) AS overlap_start, least(a.pull_in, b.pull_in) AS overlap_end,
    date_diff('second', overlap_start, overlap_end) AS overlap_seconds, a.operator_no = b.operator_no AS same_operator
FROM shift_windows a JOIN shift_windows b
  ON a.bus_id = b.bus_id AND a.row_id < b.row_id AND a.pull_out <= b.pull_in AND b.pull_out <= a.pull_in
