"""DataFrame-in, DataFrame-out building blocks: stream summaries, sketches, traversal, k-center."""
