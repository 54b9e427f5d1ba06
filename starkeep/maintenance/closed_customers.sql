SELECT customerid FROM dim_customer GROUP BY customerid HAVING NOT bool_or(iscurrent)
