"""DataFrame-to-DataFrame transformations. The plans decide where the results are written."""
