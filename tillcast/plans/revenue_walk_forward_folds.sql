-- Expanding walk-forward folds over the training months (5 folds, t = n // 6).
-- uses: revenue_holdout
WITH tr AS (
  SELECT month_end, row_number() OVER (ORDER BY month_end) - 1 AS pos FROM revenue_holdout WHERE split = 'train'
), p AS (SELECT count(*) AS n, count(*) // 6 AS t FROM tr),
folds AS (SELECT range AS fold FROM range(5))
SELECT CAST(fold AS INTEGER) AS fold, month_end,
  CASE WHEN pos < n - (5 - fold) * t THEN 'train' ELSE 'test' END AS role
FROM tr, p, folds
WHERE pos < n - (5 - fold) * t + t
