"""DataFrame operators: filters, words, scores, pairs, skew-safe joins, components."""
