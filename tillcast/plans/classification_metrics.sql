-- Activity score / 100 as a score for repeat buyers: AUC (ties half), accuracy, precision, recall, F1.
-- uses: customer_features, activity_score
WITH p AS (
  SELECT CAST(f.frequency > 1 AS INTEGER) AS y, a.activity_score / 100.0 AS s
  FROM customer_features f JOIN activity_score a USING (customer)
), soft AS (SELECT coalesce(max(CASE WHEN s > 0 AND s < 1 THEN 1 ELSE 0 END), 0) AS soft FROM p),
c AS (
  SELECT p.y, CASE WHEN soft = 1 THEN CAST(p.s >= 0.5 AS INTEGER) ELSE CAST(trunc(p.s) AS INTEGER) END AS pr, p.s
  FROM p, soft
), auc AS (
  SELECT sum(CASE WHEN a.y = 1 AND b.y = 0 THEN (CASE WHEN a.s > b.s THEN 1.0 WHEN a.s = b.s THEN 0.5 ELSE 0.0 END) END) AS u
  FROM c a, c b WHERE a.y = 1 AND b.y = 0
), k AS (
  SELECT count(*) AS n, sum(y) AS pos,
    sum(CASE WHEN pr = 1 AND y = 1 THEN 1 ELSE 0 END) AS tp, sum(CASE WHEN pr = 1 AND y = 0 THEN 1 ELSE 0 END) AS fp,
    sum(CASE WHEN pr = 0 AND y = 1 THEN 1 ELSE 0 END) AS fn, sum(CASE WHEN pr = 0 AND y = 0 THEN 1 ELSE 0 END) AS tn
  FROM c
)
SELECT CASE WHEN pos = 0 OR n - pos = 0 THEN NULL WHEN soft = 1 THEN u / (pos * (n - pos)) ELSE 0.0 END AS roc_auc,
  CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0.0 END AS accuracy,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
FROM k, auc, soft
