"""Readers and writers: Parquet tables, the customer export, request logs,
class-name files, image listings and the model registry manifest."""
