"""Weather statistics over the lake and the stored daily aggregates."""
