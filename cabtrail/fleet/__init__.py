"""Fleet operations analytics: taxi utilization, waiting locations and ride matching."""
