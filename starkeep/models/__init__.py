"""Models of churn and customer value, trained with Spark ML on the latest staged records."""
