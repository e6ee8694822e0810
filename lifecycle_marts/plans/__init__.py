"""Multi-step jobs that write tables: batch build, incremental load, order-state merge."""
