-- Each customer's fact with the greatest key, and the version that it links to.
SELECT * FROM fact_churn JOIN dim_customer USING (customer_key)
WHERE customerid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY churn_key DESC) = 1
