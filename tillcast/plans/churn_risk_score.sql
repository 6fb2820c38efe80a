-- Churn risk: silence relative to the usual purchase gap.
-- uses: customer_features
SELECT customer, CASE WHEN avg_days_between > 0 THEN 100 * (1 - exp(-recency / avg_days_between)) END AS risk_score
FROM customer_features
