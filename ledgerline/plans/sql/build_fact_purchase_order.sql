SELECT * FROM fact_purchase_order
