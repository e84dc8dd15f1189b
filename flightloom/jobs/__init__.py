"""Batch jobs that read sources or stored tables, write results and report their status."""
