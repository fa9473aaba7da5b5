"""Small statistical models, fitted with Spark aggregations and applied as column expressions."""
