-- Rule-based repeat probability.
-- uses: customer_features
SELECT customer, CASE WHEN frequency > 1 THEN 0.9 ELSE 0.1 END AS repeat_probability FROM customer_features
