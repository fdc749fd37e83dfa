"""Reading and writing the pipeline's layers: sources, raw zone, bronze, silver, gold."""
