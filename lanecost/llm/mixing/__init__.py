"""Mix data sources according to target weights, using only DataFrame functions."""
