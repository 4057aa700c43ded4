"""Batch jobs that read and write data and persist enough state to resume after an interruption."""
