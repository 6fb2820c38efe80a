-- Segment, repeat probability and activity score per customer (full outer).
-- uses: segment_naming, repeat_heuristic, activity_score
SELECT coalesce(s.customer, r.customer, a.customer) AS customer, s.segment, r.repeat_probability, a.activity_score
FROM segment_naming s
FULL OUTER JOIN repeat_heuristic r ON s.customer = r.customer
FULL OUTER JOIN activity_score a ON coalesce(s.customer, r.customer) = a.customer
