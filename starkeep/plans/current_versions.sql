-- Each customer's current version; of several, the one with the highest key.
SELECT * FROM dim_customer
WHERE iscurrent AND customerid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY customer_key DESC) = 1
