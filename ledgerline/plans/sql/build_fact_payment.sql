SELECT * FROM fact_payment
