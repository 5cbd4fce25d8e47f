"""Feed-level jobs: raw line ingestion, out-of-order profiling and top-N ranking of any table."""
