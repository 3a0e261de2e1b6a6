"""Monitoring checks for job liveness, lag and cross-job consistency."""
