"""Jobs that change stored tables without rebuilding them: merges, purges and exports."""
