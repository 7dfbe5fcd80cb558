"""Data quality reports on missing, duplicate and anomalous data between the collector and the warehouse."""
