"""An incremental PySpark vehicle-sales warehouse: files, source, bronze, silver and star schema."""
