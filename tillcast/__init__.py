"""tillcast: sales analytics and forecasting on Spark.

Cleans ERP-style exports of orders, order lines, products and partners, builds
calendar-complete monthly series, product demand panels and customer behaviour
features with DataFrame aggregations, joins and window functions, and fits
Spark ML models to forecast revenue and demand and to score customers.
"""

__version__ = "0.1.0"
