"""DataFrame operators: bars, long-series blocks, indicators, as-of join, news, signals."""
