-- Headline customer figures.
-- uses: customer_360_rules
SELECT count(*) AS customers,
  CASE WHEN count(*) > 0 THEN sum(CASE WHEN contains(segment, 'VIP') THEN 1 ELSE 0 END) / count(*) ELSE 0.0 END AS vip_ratio,
  avg(repeat_probability) AS avg_repeat_probability
FROM customer_360_rules
