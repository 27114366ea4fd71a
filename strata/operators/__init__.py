"""DataFrame-to-DataFrame operators: envelope mapping, latest row per key,
incremental loading, daily statistics and data-quality checks."""
