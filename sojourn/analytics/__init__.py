"""Reports built on readings, frames and stored results: fleet views, rule tuning and data quality."""
