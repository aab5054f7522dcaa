"""DataFrame operators: reshaping, quality, aggregation, windows, sampling,
scaling, evaluation and explanation."""
