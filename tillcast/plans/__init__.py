"""The jobs: cleaning, revenue, products, customers and reporting, as lazy DataFrame plans."""
