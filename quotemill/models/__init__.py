"""Statistical price models. Spark aggregates and partitions the data; the numerical computation runs in tasks."""
