"""Incremental maintenance of stored tables. Every step is idempotent and safe to retry after an interruption."""
