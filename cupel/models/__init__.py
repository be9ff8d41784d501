"""Models trained on the silver layer. Each is fitted on Spark, saved, and applied as native column expressions."""
