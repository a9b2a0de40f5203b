"""The warehouse models: staging, core and serving."""
