"""Read and validate raw input data, and write results."""
