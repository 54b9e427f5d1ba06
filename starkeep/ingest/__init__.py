"""Jobs on the data upstream of staging: the source table and the landed CSV files."""
