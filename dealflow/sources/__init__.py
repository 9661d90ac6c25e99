"""Reading raw extracts, seed CSV, received deal files, JDBC tables and live CRM listings."""
