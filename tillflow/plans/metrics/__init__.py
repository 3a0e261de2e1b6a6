"""Jobs that compute, publish, repair and break down the daily metrics."""
