"""Shared infrastructure for streaming jobs: execution, restarts and state management across batches."""
