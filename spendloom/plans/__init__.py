"""Batch jobs: operators composed into models, reports and restartable loads."""
