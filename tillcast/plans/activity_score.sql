-- Activity score 0-100 from recency decay and relative log frequency.
-- uses: customer_features
WITH t AS (SELECT CASE WHEN max(frequency) > 0 THEN max(frequency) ELSE 1 END AS top FROM customer_features)
SELECT customer,
  round_even(least(greatest((0.6 * exp(-recency / 60.0) + 0.4 * ln(1 + frequency) / ln(1 + top)) * 100, 0.0), 100.0), 1) AS activity_score
FROM customer_features, t
