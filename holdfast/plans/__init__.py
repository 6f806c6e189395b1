"""Batch jobs: operators composed into restartable steps that write to a warehouse."""
