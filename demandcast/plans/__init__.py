"""Compose operators into feature tables and into jobs that read inputs, publish outputs and report results."""
