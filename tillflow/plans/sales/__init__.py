"""Sales reports for the dashboards."""
